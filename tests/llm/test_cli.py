"""End-to-end tests for the corpus CLI. The texts, chats and secret key are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweir.llm.cli import main
from logweir.session import get_shared_folder
from logweir.sources.files import Folder
from tests.llm.support import generate_text
from tests.support.rows import values

TEXTS = [
    generate_text(40, 1),
    generate_text(40, 1),
    generate_text(40, 2),
    "jo.doe@mail.test",
]
TABLES = {
    "docs": {
        "doc_id": [0, 1, 2, 3],
        "text": TEXTS,
        "lang": ["en"] * 4,
        "source": list("abab"),
    },
    "pages": {"html": ["<nav>Home</nav><article><p>Fish &amp; chips</p></article>"]},
    "labels": {"doc_id": [0], "quality": [1], "toxic": [0]},
    "items": {"item_id": [7], "text": [TEXTS[2]]},
    "chats": {"conv_id": [1], "turn": [0], "role": ["user"], "text": ["Hi"]},
}
GREETING_CHAT_JSON = '{"messages":[{"content":"Hi","role":"user"}]}'


@pytest.fixture
def run(spark, tmp_path):
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    (tmp_path / "secret").write_text("key\n")
    (tmp_path / "tools").write_text("{}")
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("extract @pages @out", "text", ["Fish & chips"]),
        ("quality @docs @out --labels @labels", "kept", [False, True, True, True]),
        ("toxicity @docs @out --labels @labels", "score", [0] * 4),
        ("near-duplicates @docs @out", "class_id", [0, 0, 2, 3]),
        ("remove-repeats @docs @out", "text", sorted(["", *TEXTS[1:]])),
        ("contamination @docs @out --benchmark @items", "item_ids", [[], [], [], [7]]),
        ("mask @docs @out --secret-file @secret", "n_replaced", [0, 0, 0, 1]),
        ("transcripts @chats @out --tools @tools", "json", [GREETING_CHAT_JSON]),
        ("pack @docs @out", "size(pieces)", [4]),
        ("shard @docs @out --shards 2", "shard || source", ["0a", "0b", "1a", "1b"]),
    ],
)
def test_command_writes_output_and_cleans_up_temp_files(
    spark, tmp_path, run, line, column, expected
):
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = set(shared_folder.names("*"))
    run(line)
    assert (
        values(spark.read.parquet(f"{tmp_path}/out"), f"{column} AS found") == expected
    )
    assert set(shared_folder.names("*")) == entries_before


def test_existing_output_raises_and_is_not_overwritten(tmp_path, run):
    with pytest.raises(FileExistsError):
        run("remove-repeats @docs @docs")
    assert pq.read_table(tmp_path / "docs")["text"].to_pylist() == TEXTS
