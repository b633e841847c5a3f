"""Deep components, reports of plain job calls, run keys and late stream files."""

from __future__ import annotations

import json
import os
import time

from weftgraph.operators import components
from weftgraph.streaming.words import LANDED_SCHEMA, read_landed


def test_late_old_and_repeated_files_land_once(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def deliver(name, copy, arrived, age_days=0):
        rows = [{"file_name": name, "arrived_at": arrived, "line_no": n, "line": f"{name} {n}"} for n in (1, 2)]
        file = landing / f"{name}-{copy}.json"
        file.write_text("\n".join(map(json.dumps, rows)))
        then = time.time() - age_days * 86400
        os.utime(file, (then, then))
        query = (read_landed(spark, str(landing)).writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
        query.awaitTermination()

    deliver("new", 1, "2026-03-01T10:01:00.000000Z")
    deliver("late", 1, "2026-03-01T02:00:00.000000Z")
    deliver("old", 1, "2026-03-01T10:02:00.000000Z", age_days=30)
    deliver("new", 2, "2026-03-02T18:00:00.000000Z")
    lines = sorted(r["line"] for r in spark.read.schema(LANDED_SCHEMA).parquet(out).collect())
    assert lines == ["late 1", "late 2", "new 1", "new 2", "old 1", "old 2"]
