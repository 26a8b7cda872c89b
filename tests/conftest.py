import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import WRITTEN_PLANS, get_formatted_plan, write_input_tables
from waybill.session import build_session

_TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # On tiny tables, no code runs long enough to benefit from the JVM's optimizing JIT compiler.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(
                [*java_options, f"-Dderby.system.home={scratch_dir}"]
            ),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a full set of generated tables, including dirty rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample_dir, awkward_dir, empty_dir):
    """Map dataset names to input directories, for tests parametrized over several datasets."""
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="session")
def note_written_plans():
    """Capture the query plans of Parquet writes, since the DataFrame a job returns usually just scans its output."""
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        if (plans := WRITTEN_PLANS.get(writer._df.sparkSession)) is not None:
            plans.append(get_formatted_plan(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield


@pytest.fixture(scope="session", autouse=True)
def start_concurrent_tests(request, tmp_path_factory, note_written_plans):
    """Run tests marked `concurrent` in a thread pool, each with its own Spark session.

    On small tables, run time is dominated by single-threaded query planning. Concurrent tests
    can use only `tmp_path` and the session-scoped fixtures above.
    """

    def resolve_argument(item, name):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name in params:
            return params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        value = request.getfixturevalue(name)
        return value.newSession() if name == "spark" else value

    pool = ThreadPoolExecutor(os.cpu_count())
    for item in request.session.items:
        if item.get_closest_marker("concurrent"):
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[_TEST_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a concurrent test and report its result in the normal test order."""
    if _TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_TEST_FUTURE_KEY].result()
    return True
