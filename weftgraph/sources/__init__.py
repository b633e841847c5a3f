"""Readers and writers: tables, edge and arc text, binary graphs, transaction files, sinks."""
