import os

import pytest

from tests.support.awkward import (
    write_edge_case_dataset,
    write_empty_dataset,
    write_skewed_dataset,
)
from tests.support.inputs import Inputs

_DATASET_WRITERS = {
    "awkward": write_edge_case_dataset,
    "empty": write_empty_dataset,
    "skewed": write_skewed_dataset,
}


@pytest.fixture(
    scope="session", params=os.environ.get("PLAN_INPUTS", "awkward").split(",")
)
def data(request, spark, samples, tmp_path_factory):
    """Provide the input dataset for plan tests, defaulting to the edge-case dataset (``awkward``).

    Set PLAN_INPUTS to a comma-separated list to use others: ``empty``, ``skewed``, or sample
    directories such as ``sf0.01``.
    """
    if request.param not in _DATASET_WRITERS:
        return Inputs(spark, samples / request.param)
    dataset_dir = tmp_path_factory.mktemp(request.param)
    _DATASET_WRITERS[request.param](samples / "sf0.001", dataset_dir)
    return Inputs(spark, dataset_dir)
