"""Prepare training data. Each command reads Parquet and writes Parquet to a new folder."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from logweir.llm import toxicity
from logweir.llm.corpus import scratch
from logweir.llm.decontamination import contamination
from logweir.llm.html_extraction import extract_main_text, learn_weights
from logweir.llm.jaccard_join import similarity_classes
from logweir.llm.minhash import Similarity
from logweir.llm.packing import assemble_sequences, pack
from logweir.llm.phrase_index import PhraseIndex
from logweir.llm.quality import judge_quality
from logweir.llm.sharding import assign_shards, write_shards
from logweir.llm.substring_dedup import remove_repeats
from logweir.llm.surrogates import replace_personal_data
from logweir.llm.tokenization import tokenize_and_chunk
from logweir.llm.tool_calls import transcripts
from logweir.session import build_session
from logweir.sources.files import Folder


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    return extract_main_text(pages, learn_weights(pages)).drop("html")


def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Judge each document by cutoffs that are certified on labelled ones."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return judge_quality(docs, labels, args.stratum, args.max_false_rejection)


def _toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn from the confirmed toxic documents, and add a score to every one."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return toxicity.train(docs, labels, args.prior).score(docs)


def _near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List each document's class of copies and near copies."""
    return similarity_classes(docs, Similarity(threshold=args.threshold))


def _remove_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the passages that an earlier document has."""
    return remove_repeats(docs, args.min_words)


def _contamination(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tell how much of each document comes from a benchmark."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    return contamination(PhraseIndex.build(docs), items, args.window, args.slop)


def _mask(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Put surrogates in place of personal data and credentials."""
    return replace_personal_data(docs, args.secret_file.read_text().strip())


def _transcripts(messages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write each conversation as canonical JSON, with its tool calls linked and checked."""
    return transcripts(messages, json.loads(args.tools.read_bytes()))


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and fill training sequences with them."""
    pieces = tokenize_and_chunk(docs, args.tokenizer, args.tokens, args.end_id)
    return assemble_sequences(pack(pieces, args.tokens))


def _shard(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Shuffle the documents into shards that each have the mixture of the whole."""
    return assign_shards(docs, args.shards, args.stratum, args.seed)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    parser.add_argument("--master", help="leave unset under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.add_argument("input", help="Parquet to read")
        sub.add_argument("output", help="a folder that does not exist yet")
        sub.set_defaults(job=job, write=lambda rows, path: rows.write.parquet(path))
        return sub

    command(_extract)

    sub = command(_quality)
    sub.add_argument("--labels", required=True, help="Parquet with doc_id and quality")
    sub.add_argument(
        "--stratum", default="lang", help="the column whose values get own cutoffs"
    )
    sub.add_argument("--max-false-rejection", type=float, default=0.05)

    sub = command(_toxicity)
    sub.add_argument("--labels", required=True, help="Parquet with doc_id and toxic")
    sub.add_argument(
        "--prior", type=float, help="the share of toxic texts in the corpus"
    )

    command(_near_duplicates).add_argument(
        "--threshold", type=float, default=Similarity.threshold
    )
    command(_remove_repeats).add_argument("--min-words", type=int, default=13)

    sub = command(_contamination)
    sub.add_argument("--benchmark", required=True, help="Parquet with item_id and text")
    sub.add_argument("--window", type=int, default=13, help="the words of a match")
    sub.add_argument(
        "--slop", type=int, default=0, help="other words allowed inside a match"
    )

    sub = command(_mask)
    sub.add_argument(
        "--secret-file", type=Path, required=True, help="holds the surrogates' key"
    )

    sub = command(_transcripts)
    sub.add_argument(
        "--tools", type=Path, required=True, help="JSON Schemas by tool name"
    )

    sub = command(_pack)
    sub.add_argument(
        "--tokenizer", help="by default byte_bpe_50k.json in TOKENIZER_DIR"
    )
    sub.add_argument(
        "--tokens", type=int, default=2048, help="the length of a sequence"
    )
    sub.add_argument(
        "--end-id", type=int, default=0, help="the token that ends a document"
    )

    sub = command(_shard)
    sub.add_argument("--shards", type=int, default=8)
    sub.add_argument(
        "--stratum", default="source", help="the column whose mixture is kept"
    )
    sub.add_argument("--seed", type=int, default=0)
    sub.set_defaults(write=write_shards)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and delete its working tables."""
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    # Spark would refuse the folder too, but only after all the work before the last step.
    if Folder(spark, args.output).exists():
        raise FileExistsError(args.output)
    with scratch(spark):
        args.write(args.job(spark.read.parquet(args.input), args), args.output)
