"""Tests of the library. They read the sample tables from the folder that ``TEST_DATA_DIR`` names."""

import sys

import pytest
from pyspark import cloudpickle

pytest.register_assert_rewrite("tests.support")

# The stand-in clients of some tests run inside tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
