import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, prose
from tidemill import cli
from tidemill.llm import commands
from tidemill.llm.tokenizing import default_tokenizer_path
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import create_small_dataframe


@pytest.fixture
def run(spark, tmp_path, sample_tables):
    """Return a CLI runner that resolves arguments starting with a slash to paths under ``tmp_path``."""
    rows = [*((doc_id, prose(doc_id)) for doc_id in range(6)), (6, "few words")]
    create_documents_df(spark, rows, source=["early"] * 3 + ["late"] * 4).write.parquet(
        f"{tmp_path}/raw"
    )

    def run_command(command_line: str) -> None:
        arg_templates = [
            f"{tmp_path}{arg}" if arg.startswith("/") else arg
            for arg in command_line.split()
        ]
        argv = [
            arg.format(tokenizer=default_tokenizer_path(), tables=sample_tables)
            for arg in arg_templates
        ]
        args = cli.build_parser({"corpus": commands}).parse_args(
            ["--show", "0", "corpus", *argv]
        )
        assert cli.run(spark, args) == cli.SUCCEEDED

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "resample /raw /raw /out",
        "scan-licenses /raw /out",
        "dedup-lines /raw /out --max-edits 1",
        "dedup-passages /raw /out",
        "dedup-documents /raw /out",
        "count /raw {tokenizer} /out",
        "nearest {tables}/embeddings.parquet {tables}/embeddings.parquet /out --hits 1",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_publishes_output(spark, run, tmp_path, line):
    run(line)
    assert read_published(spark, f"{tmp_path}/out").count() >= 7


def test_chained_commands_preserve_curriculum_order_after_packing(spark, run, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "name,measure,per,least,most\ntoo_short,n_words,,5,\n"
    )
    weights = {"early": [1.0, 0.0, 0.0], "late": [0.0, 0.0, 1.0]}
    create_small_dataframe(
        spark, weights.items(), "source string, weights array<double>"
    ).write.parquet(f"{tmp_path}/schedules")
    run("filter-quality /raw /good --rules /rules.csv")
    run("mix /good /mixed --schedules /schedules --budget-share 1")
    run("pack /mixed {tokenizer} /packed --length 64 --end-id 50256 --phase-words 120")

    sequences = (
        read_published(spark, f"{tmp_path}/packed").orderBy("sequence_id").collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u2")
    texts = (
        Tokenizer.from_file(default_tokenizer_path())
        .decode(token_ids, skip_special_tokens=False)
        .split("<|endoftext|>")
    )
    assert [set(texts[:3]), set(texts[3:6])] == [
        set(map(prose, range(start, start + 3))) for start in (0, 3)
    ]
    assert not any(texts[6:])
