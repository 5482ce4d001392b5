"""Hive SerDe text tables, checked in a separate process whose session has Hive support.

The child process keeps its embedded metastore (a Derby database inside that
process, no server) and tables in a temporary folder.
"""

import json
import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

CHILD = textwrap.dedent("""
    import datetime as dt, json, os, sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    from ledgerstack.sources.sinks import write_hive_text_table
    scratch = {scratch!r}
    spark = (SparkSession.builder.master("local[2]").appName("hive-text")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", os.path.join(scratch, "tables"))
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     "jdbc:derby:;databaseName=" + os.path.join(scratch, "metastore_db") + ";create=true")
             .enableHiveSupport().getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    T = dt.datetime
    # Made-up rows with edge-case text: trailing spaces, a leading full-width space, an empty string, NULLs.
    df = spark.createDataFrame(
        [(1, "城市 ", None, T(2024, 1, 2, 3, 4, 5, 678901)), (2, "　北区", 3, None), (3, "", None, None)],
        "id long, name string, level int, updated_at timestamp_ntz")
    write_hive_text_table(df, "default.cities")
    out = write_hive_text_table(df, "default.cities")
    same = sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    kind = dict(spark.table("default.cities").dtypes)["updated_at"]
    restored = dict(out.dtypes)["updated_at"]
    fmt = spark.sql("DESCRIBE FORMATTED default.cities").where("col_name = 'Serde Library'").first()[1]
    location = spark.sql("DESCRIBE FORMATTED default.cities").where("col_name = 'Location'").first()[1]
    lines = sorted(r[0] for r in spark.read.text(location).collect())
    print(json.dumps({{"same": same, "serde": fmt, "lines": lines, "kind": kind, "restored": restored}}))
""")


def test_hive_serde_text_table_round_trip(tmp_path):
    scratch = str(tmp_path)
    script = CHILD.format(root=ROOT, scratch=scratch)
    env = dict(os.environ)
    env["PYSPARK_SUBMIT_ARGS"] = f"--driver-java-options -Dderby.system.home={scratch} pyspark-shell"
    res = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True,
                         text=True, timeout=600)
    assert res.returncode == 0, res.stderr[-3000:]
    out = json.loads(res.stdout.strip().splitlines()[-1])
    assert out["same"]
    assert out["kind"] == "timestamp" and out["restored"] == "timestamp_ntz"
    assert out["serde"].endswith("LazySimpleSerDe")
    assert "3\u0001\u0001\\N\u0001\\N" in out["lines"]
    assert "1\u0001城市 \u0001\\N\u00012024-01-02 03:04:05.678901" in out["lines"]
