import logging

import pytest
from pyspark.sql import functions as F

from staycast.errors import SourceTableError, StaycastError, TooLargeError
from staycast.plans.validation import validate_tables
from staycast.queries.events_sql import DIAGNOSIS_EVENTS
from staycast.sources import scratch
from staycast.sources.layout import build_site_workspaces, slugify
from staycast.sources.schemas import HOSPITALIZATION, LABS, PATIENT_ASSESSMENTS, VITALS
from staycast.sources.tables import TableFolder
from tests.support import table


def test_error_message_names_missing_table_or_column(spark, small_dir, tmp_path):
    TableFolder(spark, small_dir).read(VITALS).drop("vital_value").write.parquet(
        str(tmp_path / "vitals.parquet")
    )
    with pytest.raises(SourceTableError, match="'labs' is missing"):
        TableFolder(spark, tmp_path).read(LABS)
    with pytest.raises(
        SourceTableError, match="'vitals' lacks the required column vital_value"
    ):
        TableFolder(spark, tmp_path).read(VITALS)


@pytest.mark.parametrize("file_type", ["orc", "csv"])
@pytest.mark.parametrize(
    "source",
    [HOSPITALIZATION, LABS, PATIENT_ASSESSMENTS],
    ids=lambda source: source.name,
)
def test_orc_and_csv_reads_match_parquet(spark, odd_dir, tmp_path, file_type, source):
    raw_df = TableFolder(spark, odd_dir).read_as_recorded(source)
    converted_tables = TableFolder(spark, tmp_path, file_type)
    if file_type == "csv" and source is HOSPITALIZATION:
        raw_df = raw_df.withColumn("diagnoses", F.to_json("diagnoses"))
    raw_df.select(*reversed(raw_df.columns)).write.save(
        converted_tables.path(source),
        file_type,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    assert (
        converted_tables.read(source).collect()
        == TableFolder(spark, odd_dir).read(source).collect()
    )


def test_timestamps_without_time_zone_log_warning(spark, small_dir, caplog):
    with caplog.at_level(logging.WARNING):
        validate_tables(TableFolder(spark, small_dir))
    assert [message.split(".")[0] for message in caplog.messages] == [
        "patient_assessments"
    ]


def test_site_names_are_slugified_to_unique_directory_prefixes():
    assert [slugify(name) for name in (" St. Ame's (East) ", "Clínica 2")] == [
        "st_ame_s_east",
        "cl_nica_2",
    ]
    for invalid_name in (None, "", " -- ", "医院"):
        with pytest.raises(ValueError, match="no letter or digit"):
            slugify(invalid_name)
    with pytest.raises(ValueError, match="share the folder prefix 'a_b'"):
        build_site_workspaces("root", ["A-B", "a b"])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(scratch.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooLargeError, match="more than 4 things"):
        scratch.collect_bounded(spark.range(5), 4, "things")


def test_checkpoint_directory_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(StaycastError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
