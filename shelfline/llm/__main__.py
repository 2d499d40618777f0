"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfline.folders import Folder
from shelfline.llm import bpe
from shelfline.llm.digest_index import DigestIndex
from shelfline.llm.main_text import extract_main_text, fit_block_classifier
from shelfline.llm.mixing import BLOCK_WORDS, PackedSources
from shelfline.llm.passages import remove_repeated_passages
from shelfline.llm.quality import drop_rejected
from shelfline.llm.shards import Shards
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.token_files import TokenFiles
from shelfline.llm.token_ids import tokenize
from shelfline.llm.urls import SiteRule, classify_urls
from shelfline.session import build_session


def urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Judge each page by its address."""
    sites = [
        (verdict, *site.partition("/"))
        for verdict in ("allow", "block")
        for site in getattr(options, verdict)
    ]
    return classify_urls(
        pages,
        [SiteRule(verdict, host, slash + path) for verdict, host, slash, path in sites],
    )


def extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Turn pages into documents that hold their main text."""
    return extract_main_text(pages, fit_block_classifier(pages)).withColumnRenamed(
        "page_id", "doc_id"
    )


def quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return drop_rejected(docs)


def dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents whose text is not yet in the digest index, and enter them."""
    return DigestIndex(Folder(docs.sparkSession, options.index)).new_documents(
        docs, options.batch
    )


def near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut the passages that repeat an earlier document."""
    return remove_repeated_passages(docs)


def mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Draw blocks of words from the sources by weight."""
    weights = {
        source: float(weight)
        for source, _, weight in (pair.rpartition("=") for pair in options.weights)
    }
    return (
        PackedSources(docs, options.block_words)
        .mix(weights, options.words, options.max_epochs)
        .blocks()
    )


def encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode the texts by the byte-level BPE of a rank file."""
    return bpe.encode(docs, bpe.Vocabulary.from_rank_file(options.ranks)).drop(
        "id_bytes"
    )


def token_files(docs: DataFrame, options: Namespace) -> None:
    """Write Huffman-coded token files."""
    TokenFiles(Folder(docs.sparkSession, options.output)).write(
        tokenize(docs, options.tokenizer, options.end_id)
    )


def reshard(docs: DataFrame, options: Namespace) -> None:
    """Write the manifest, and the rewritten files, of that many shards of equal size."""
    Shards.of_table(docs.sparkSession, options.input).reshard(
        options.shards, Folder(docs.sparkSession, options.output)
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.command(build_session().read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[DataFrame, Namespace], DataFrame | None], **options: dict
    ) -> None:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        added.add_argument("input", help="Parquet file or folder")
        added.add_argument("output", help="new folder")
        for name, settings in options.items():
            added.add_argument(
                f"--{name.replace('_', '-')}",
                required="default" not in settings,
                **settings,
            )

    sites = {"nargs": "+", "default": [], "metavar": "HOST[/PATH]"}
    add(urls, allow=sites, block=sites)
    add(extract)
    add(quality)
    add(
        dedup,
        index={"help": "folder of the digest index"},
        batch={"help": "name of this batch; a rerun repeats it"},
    )
    add(near_dedup)
    add(passages)
    add(
        mix,
        weights={"nargs": "+", "metavar": "SOURCE=WEIGHT"},
        words={"type": float, "help": "size of the mix"},
        max_epochs={"type": int, "default": 2},
        block_words={"type": int, "default": BLOCK_WORDS},
    )
    add(encode, ranks={"help": "a .tiktoken file"})
    add(
        token_files,
        tokenizer={"help": "a tokenizer.json file"},
        end_id={"type": int, "help": "id after each text"},
    )
    add(reshard, shards={"type": int})
    return parser


if __name__ == "__main__":
    main()
