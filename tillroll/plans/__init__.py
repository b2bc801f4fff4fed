"""The jobs: cleansing of each raw input, the mart, reports and audits.

Each cleansing job is a function from raw (and parent) DataFrames to a
``Cleansed`` pair of DataFrames: the clean table and its quarantine table.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Cleansed(NamedTuple):
    clean: DataFrame
    errors: DataFrame
