import re
from pathlib import Path

from veilframe.cli import main

ROOT = Path(__file__).parent.parent


def test_quick_start_runs(spark, data_dir):
    namespace = {"spark": spark, "data_dir": data_dir}
    exec(
        re.search(r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL)[
            1
        ],
        namespace,
    )
    assert namespace["masked"].count() == namespace["tables"]["crm.persons"].count()


def test_sample_config_installs(spark, data_dir):
    config_args = [
        f"--{name}={ROOT}/config/{name}.tsv" for name in ("policy", "references")
    ]
    assert (
        main(
            [
                "install",
                "--site=sample",
                f"--source={data_dir}/{{table}}.parquet",
                *config_args,
            ]
        )
        == 0
    )
    assert (
        spark.sql("SHOW VIEWS IN sample_release").filter("NOT isTemporary").count() == 3
    )
