"""End-to-end test of the CLI commands, from synthetic pages to token files."""

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.folders import Folder
from shelfline.llm.__main__ import main
from shelfline.llm.jobs import RANK_FILE, TOKENIZER_FILE
from shelfline.llm.shards import Shards
from shelfline.llm.token_files import TokenFiles
from tests.llm.corpus import generate_text, tokenizer_file


def test_pipeline_from_pages_to_token_files(spark, tmp_path):
    def run(command: str, source: str, *options: object) -> Folder:
        main(
            [
                command,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{command}",
                *map(str, options),
            ]
        )
        return Folder(spark, f"{tmp_path}/{command}")

    def read_column(folder: Folder, sort_key: str, column: str) -> list:
        return [
            value
            for _, value in sorted(
                spark.read.parquet(str(folder)).select(sort_key, column).collect()
            )
        ]

    texts = [
        generate_text(1, 2_000),
        "too short",
        generate_text(1, 2_000),
        generate_text(1, 2_001),
        f"{generate_text(1, 60)} {generate_text(2, 30)}",
    ]
    pages = [
        {"page_id": n, "url": f"http://a.example/{n}", "html": f"<main>{text}"}
        for n, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages")
    pq.write_table(
        pa.table({"doc_id": range(5), "text": texts, "source": ["a"] * 5}),
        tmp_path / "documents",
    )

    verdicts = run("urls", "pages", "--block", "a.example", "--allow", "a.example/1")
    assert read_column(verdicts, "page_id", "verdict") == [
        "block",
        "allow",
        "block",
        "block",
        "block",
    ]
    run("extract", "pages")
    run("quality", "extract")
    run("dedup", "quality", "--index", tmp_path / "index", "--batch", "first")
    assert read_column(run("near-dedup", "dedup"), "url", "doc_id") == [2, 4]
    assert read_column(run("passages", "near-dedup"), "doc_id", "removed_words") == [
        0,
        60,
    ]

    ids = read_column(
        run("encode", "passages", "--ranks", tokenizer_file(RANK_FILE)), "doc_id", "ids"
    )
    files = TokenFiles(
        run(
            "token-files",
            "passages",
            "--tokenizer",
            tokenizer_file(TOKENIZER_FILE),
            "--end-id",
            7,
        )
    )
    assert [
        i for chunk in sorted(files.read_range(0, 10**6).collect()) for i in chunk.ids
    ] == [*ids[0], 7, *ids[1], 7]
    assert Shards.load(run("reshard", "passages", "--shards", 2)).read().count() == 2
    blocks = run(
        "mix", "documents", "--weights", "a=1", "--words", 300, "--block-words", 100
    )
    assert [len(words) for words in read_column(blocks, "slot", "words")] == [100] * 3
