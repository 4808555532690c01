"""The command line runs ingest, report and dashboard end to end on a made-up bulk folder."""

import glob
import os

from grantlake.__main__ import main
from tests.test_ingest import write_bulk


def test_cli_end_to_end(spark, scratch):
    raw = write_bulk(os.path.join(scratch, "raw"))
    clean = os.path.join(scratch, "clean")
    main(["ingest", raw, clean])
    main(["report", clean, os.path.join(scratch, "report"), "--k", "5"])
    main(["dashboard", clean, os.path.join(scratch, "dash"), "--lo", "2020", "--hi", "2021"])
    assert glob.glob(os.path.join(scratch, "report", "patent_report.json", "part-*"))
    parts = glob.glob(os.path.join(scratch, "dash", "dashboard.csv", "part-*"))
    text = open(parts[0], encoding="utf-8").read()
    assert "metrics,total_patents,4" in text and "per_year,2021,2" in text
