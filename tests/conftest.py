import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings

from newsflow import schemas
from newsflow.plans.catalog import get_all_queries
from newsflow.resources import LanguageResources
from newsflow.scratch import scratch_scope
from newsflow.session import build_session
from tests import awkward, samples

# Keep max_examples low: each Hypothesis example is a whole list of inputs and runs a Spark job.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "newsflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a fractional-hour UTC offset, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset with 2,500 articles."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of the sample dataset ten times the size of ``sample_dir``."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(samples.TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def resources(spark) -> LanguageResources:
    return LanguageResources.from_tables(
        lexicon=samples.make_df(spark, samples.LEXICON, schemas.LEXICON),
        modifiers=samples.make_df(spark, samples.MODIFIERS, schemas.MODIFIERS),
        stop_words=samples.make_df(spark, samples.STOP_WORDS, schemas.STOP_WORDS),
        lemmas=samples.make_df(spark, samples.LEMMAS, schemas.LEMMAS),
    )


@pytest.fixture(scope="module")
def pool(spark):
    """Provide a thread pool for concurrent jobs. Small jobs are dominated by query planning and leave cores idle."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def start_query(spark, pool):
    """Return a function that submits a catalog query in its own session, with optional SQL settings."""

    def run_query(name: str, data_dir: str, sql_settings: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        for setting, value in sql_settings.items():
            session.conf.set(setting, value)
        with scratch_scope():
            return get_all_queries()[name](session, data_dir).toArrow()

    def submit_query(
        name: str, data_dir: str, sql_settings: dict[str, str] | None = None
    ) -> Future[pa.Table]:
        return pool.submit(run_query, name, data_dir, sql_settings or {})

    return submit_query


@pytest.fixture(scope="module")
def selected(request):
    """Return a function that lists the parameters of a test's selected cases, so they can be started in advance."""

    def get_selected_params(test_fn) -> list[dict]:
        return [
            item.callspec.params
            for item in request.session.items
            if item.function is test_fn
        ]

    return get_selected_params
