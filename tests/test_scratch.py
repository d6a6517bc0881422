"""Test that materialized stages delete their own intermediate results and nothing else."""

from pathlib import Path
from urllib.parse import urlparse

from unspent.sources.scratch import (
    run_materialized_stages,
    materialize,
    self_contained_step,
)


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialized_stages_keep_only_initial_input_and_final_result(spark):
    input_dirs, intermediate_dirs = [], []

    def double_ids(df):
        assert not any(path.exists() for path in input_dirs[1:] + intermediate_dirs)
        intermediate_df = materialize(df.selectExpr("2 * id AS id"))
        input_dirs.append(get_input_dir(df))
        intermediate_dirs.append(get_input_dir(intermediate_df))
        return intermediate_df

    input_df = materialize(spark.range(3))
    with self_contained_step():
        result_df = run_materialized_stages(input_df, [double_ids] * 4)
        assert sorted(row.id for row in result_df.collect()) == [0, 16, 32]
        assert [path for path in input_dirs + intermediate_dirs if path.exists()] == [
            get_input_dir(input_df)
        ]
    assert not get_input_dir(result_df).exists()
    assert run_materialized_stages(input_df, []).count() == 3
