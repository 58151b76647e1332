from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_rows
from wealthloom.scratch import (
    SHARED_FOLDER_CONF_KEY,
    materialize,
    materialize_step,
    released_afterwards,
    get_shared_folder,
)
from wealthloom.sources.filesystem import TemporaryFolder


def session_without_a_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(2))

    assert_rows(materialized_df, [(0,), (1,)])
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_CONF_KEY)).as_uri()
    assert all(path.startswith(shared_uri) for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        get_shared_folder(session_without_a_shared_folder(master))


def test_local_mode_falls_back_to_temporary_folder():
    session = session_without_a_shared_folder("local[*]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_context_manager_cleans_up_only_its_own_tables_on_failure(spark):
    existing_df = materialize(spark.range(2))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())

    with pytest.raises(InterruptedError), released_afterwards():
        materialize(materialize(existing_df))
        raise InterruptedError

    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert_rows(existing_df, [(0,), (1,)])


def test_materialize_step_cleans_up_intermediate_results(spark):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())

    result = materialize_step(spark, lambda: materialize(materialize(spark.range(2))))

    assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 1
    assert_rows(result, [(0,), (1,)])
