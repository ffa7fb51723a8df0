"""Run a corpus operator on a folder of tables and write the full result as Parquet."""

import argparse

from batchwright.catalog import get_area_queries
from batchwright.session import build_session

if __name__ == "__main__":
    queries = get_area_queries("llm")
    parser = argparse.ArgumentParser(
        prog="python -m batchwright.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("tables")
    parser.add_argument("output", help="a new folder")
    options = parser.parse_args()
    queries[options.query](build_session(), options.tables).write.parquet(
        options.output
    )
