"""A hand-made micro set of raw bulk rows with every trap in a few lines (made up for the tests)."""

from __future__ import annotations

from grantlake.plans.tables import CleanTables
from grantlake.sources.raw import RawTables

PATENTS = [
    ("p1", "Widget", "2020-01-07"),
    ("p2", 'Gear "X"', "2020-06-30"),
    ("p3", "", "2021-03-02"),
    ("p4", "Chair", "2021-02-30"),
    ("p5", "Valve", "2021-11-09"),
]
ABSTRACTS = [("p1", "A widget."), ("p2", ""), ("p9", "Orphan.")]
INVENTORS = [
    ("p1", "i1", "Ann", "Lee", "L1"),
    ("p2", "i1", "Anne", "Kim", "L2"),
    ("p2", "i1", "Anne", "Kim", "L2"),
    ("p2", "i2", "Bo", "Chen", "L2"),
    ("p3", "i3", "Bo", "Chen", "L3"),
    ("p3", "", "Cy", "Poe", "L1"),
    ("p4", "i4", "", "", "L9"),
    ("p9", "i2", "Bo", "Chen", "L2"),
]
LOCATIONS = [("L1", "US"), ("L2", "JP"), ("L3", "NA")]
LINKS = [
    ("p1", "0", "old", "c1"),
    ("p2", "0", "old", "c1"),
    ("p2", "1", "old", "c2"),
    ("p3", "0", "old", ""),
    ("p5", "0", "old", "c1"),
]
NAMES = [("p1", "0", "ACME INC"), ("p2", "0", "Acme, Inc."), ("p2", "1", ""), ("p3", "0", "Ghost LLC"), ("p5", "0", "ACME INC")]


def raw_frames(spark):
    return dict(
        patents=spark.createDataFrame(PATENTS, "patent_id string, patent_title string, patent_date string"),
        abstracts=spark.createDataFrame(ABSTRACTS, "patent_id string, patent_abstract string"),
        inventors=spark.createDataFrame(
            INVENTORS,
            "patent_id string, inventor_id string, disambig_inventor_name_first string, "
            "disambig_inventor_name_last string, location_id string",
        ),
        locations=spark.createDataFrame(LOCATIONS, "location_id string, disambig_country string"),
        assignee_links=spark.createDataFrame(
            LINKS, "patent_id string, assignee_sequence string, disamb_assignee_id_20230101 string, disamb_assignee_id_20240101 string"
        ),
        assignee_names=spark.createDataFrame(NAMES, "patent_id string, assignee_sequence string, raw_assignee_organization string"),
    )


def raw_tables(spark) -> RawTables:
    return RawTables.from_frames(**raw_frames(spark))


def clean_tables(spark) -> CleanTables:
    return CleanTables.build(raw_tables(spark))
