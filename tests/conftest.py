import pytest

from furrowlake.operators.ordered import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from furrowlake.session import configured
from furrowlake.storage.lakehouse import Lakehouse
from tests.rough_exports import write_dirty_copy
from tests.support import local_session, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(params=[DEFAULT_HOT_KEY_ROWS, 4], ids=["whole keys", "sliced keys"])
def slicing(request, spark):
    """Run a test with the default hot-key threshold, and again with a threshold of only a few rows."""
    with configured(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough exports")
    write_dirty_copy(sample_data_dir("sf0.01"), folder)
    return str(folder)
