from types import SimpleNamespace

import pytest

from tallyworks.sources.database import embedded_database
from tallyworks.sources.folders import (
    resolve_output_folder,
    get_shared_folder,
    working_tables,
)
from tallyworks.sources.paths import exists
from tallyworks.sources.tables import read_table, store
from tests.support import add_table_file


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={"spark.master": "yarn", **conf}, sparkContext=sc)


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert resolve_output_folder(session, None).startswith("hdfs:///shared/tallyworks-")
    assert resolve_output_folder(session, None) != resolve_output_folder(session, None)
    assert resolve_output_folder(session, "elsewhere") == "elsewhere"


def test_rejects_local_storage_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))
    with pytest.raises(ValueError, match="embedded"), embedded_database(
        fake_cluster_session({})
    ):
        pass


def test_output_dir_takes_precedence_over_checkpoint_dir():
    session = fake_cluster_session(
        {
            "spark.checkpoint.dir": "hdfs:///shared",
            "spark.tallyworks.output.dir": "hdfs:///kept",
        }
    )
    assert resolve_output_folder(session, None).startswith("hdfs:///kept/tallyworks-")


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        materialized_df = materialize(spark.range(5))
        assert materialized_df.count() == 5
    assert not any(exists(spark, file) for file in materialized_df.inputFiles())


@pytest.mark.parametrize("name", ["run[1]", "run{a,b}", "run *?"])
def test_folder_name_is_not_treated_as_glob(spark, tmp_path, name):
    add_table_file(tmp_path / name, "offers", [{"app_id": 1}])
    offers_df = read_table(spark, str(tmp_path / name), "offers")
    assert [
        row.app_id for row in store(offers_df, f"{tmp_path / name}/copy").collect()
    ] == [1]
