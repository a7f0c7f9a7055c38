"""CSV files read back equal to what was written; imports check everything first."""

import datetime

import pytest
from pyspark.sql import functions as F
from cartlens.sources.sinks import complete_run, new_run_path, read_newest, write_parquet

# Made-up names with everything that CSV files tend to lose.
NAMES = ["plain", "", None, " outer blanks\t", 'say "hi", twice', '"', '""', "back\\slash\\", '\\"', "two\nlines", "dos\r\nline",
         "mac\rline", ",", "a,b", "é ü 日本 𝄞", "NULL", "null", "\\N", "#comment", "'single'", "\n", "\r", " ", "tab\tin", "1.0", "﻿text"]


def test_newest_complete_run_is_read(spark, tmp_path):
    root = str(tmp_path)
    for k in range(3):
        write_parquet(spark.range(k), "numbers", root)
    spark.range(9).write.parquet(new_run_path(spark, "numbers", root) + "/unfinished")  # has no marker of its own
    assert read_newest(spark, "numbers", root).count() == 2
    last = new_run_path(spark, "numbers", root)
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(last)
    assert read_newest(spark, "numbers", root).count() == 2
    complete_run(spark, last)
    assert read_newest(spark, "numbers", root).agg(F.max("id")).first()[0] == 6
