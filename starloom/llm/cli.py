"""Prepare a text corpus in stages. Each command reads one Parquet table and writes a new directory for the next."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.html_extraction import extract_main_text
from starloom.llm.language_id import fit_language_model, filter_identified
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.mixing import MixConfig, fixed_weights, mix_documents
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.quality import QualityRules, filter_by_quality
from starloom.llm.substring_dedup import remove_repeated_windows
from starloom.llm.token_store import write_token_store
from starloom.llm.tokenizing import Vocabulary
from starloom.runtime import files
from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, failing fast if the output directory already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"starloom {args.command}")
    file_system, output_path = files.resolve(spark, args.output)
    if file_system.exists(output_path):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        args.run(spark.read.parquet(args.input), args)


def _extract(pages: DataFrame, args: Namespace) -> None:
    """Extract the main text of pages (page_id, url, html) into documents tagged with the given source."""
    docs_df = extract_main_text(pages).withColumnRenamed("page_id", "doc_id")
    _write_documents(
        docs_df.withColumns(
            {"lang": lit(None).cast("string"), "source": lit(args.source)}
        ),
        args,
    )


def _identify_languages(docs_df: DataFrame, args: Namespace) -> None:
    """Fill in missing languages and drop documents whose language can't be identified."""
    model = fit_language_model(
        docs_df.sparkSession.read.parquet(args.labelled) if args.labelled else docs_df
    )
    if not model.contests and not docs_df.isEmpty():
        raise SystemExit(
            "no text with a language to learn from, so all documents would go; see --labelled"
        )
    _write_documents(filter_identified(docs_df, model, args.min_score), args)


def _filter_quality(docs_df: DataFrame, args: Namespace) -> None:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    _write_documents(
        filter_by_quality(
            docs_df, QualityRules(min_words=args.min_words, fence=args.fence)
        ),
        args,
    )


def _scan_licenses(docs_df: DataFrame, args: Namespace) -> None:
    """Annotate each document with the licenses it mentions and their positions."""
    _write_documents(scan_licenses(docs_df), args)


def _dedup_lines(docs_df: DataFrame, args: Namespace) -> None:
    """Remove runs of lines that occur earlier in the corpus."""
    _write_documents(remove_repeated_lines(docs_df, args.min_run), args)


def _dedup_passages(docs_df: DataFrame, args: Namespace) -> None:
    """Remove passages that occur in an earlier document. The remaining words are joined with single spaces."""
    _write_documents(
        remove_repeated_windows(docs_df, args.window, carry=docs_df.columns), args
    )


def _dedup_documents(docs_df: DataFrame, args: Namespace) -> None:
    """Keep the first document in each near-duplicate cluster."""
    _write_documents(
        drop_near_duplicates(docs_df, args.shingle_words, args.radius), args
    )


def _decontaminate(docs_df: DataFrame, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    _write_documents(
        drop_contaminated(docs_df, docs_df.sparkSession.read.parquet(args.benchmark)),
        args,
    )


def _mix(docs_df: DataFrame, args: Namespace) -> None:
    """Downsample or upsample each source to its target share of words."""
    config = MixConfig(
        fixed_weights(dict(args.weights)), args.budget, args.max_epochs, seed=args.seed
    )
    _write_documents(mix_documents(docs_df, config).select("row.*"), args)


def _tokenize(docs_df: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and write them to a token store."""
    vocabulary = Vocabulary.from_file(
        docs_df.sparkSession, args.vocabulary, args.wordwise
    )
    write_token_store(docs_df, args.output, vocabulary, args.end_id)


def _write_documents(docs_df: DataFrame, args: Namespace) -> None:
    """Write the documents as Parquet, recomputing ``n_chars`` if present because the text may have changed."""
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs_df.columns else {}
    )
    docs_df.withColumns(length_cols).write.parquet(args.output)


def _parse_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        return subparser

    add_command("extract", _extract).add_argument(
        "--source", default="web", help="the source to give the documents"
    )

    languages = add_command("languages", _identify_languages)
    languages.add_argument(
        "--labelled",
        help="Parquet rows (text, lang) to learn from, in place of the input",
    )
    languages.add_argument(
        "--min-score", type=float, default=0.6, help="0.5 is a toss-up, 1 is certain"
    )

    quality = add_command("quality", _filter_quality)
    quality.add_argument("--min-words", type=int, default=QualityRules.min_words)
    quality.add_argument(
        "--fence",
        type=float,
        default=QualityRules.fence,
        help="in interquartile ranges",
    )

    add_command("licenses", _scan_licenses)
    add_command("dedup-lines", _dedup_lines).add_argument(
        "--min-run", type=int, default=1, metavar="LINES"
    )
    add_command("dedup-passages", _dedup_passages).add_argument(
        "--window", type=int, default=13, metavar="WORDS"
    )

    near_dedup = add_command("dedup-documents", _dedup_documents)
    near_dedup.add_argument("--shingle-words", type=int, default=4)
    near_dedup.add_argument("--radius", type=int, default=4, metavar="BITS")

    decontaminate = add_command("decontaminate", _decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="Parquet rows (item_id, text)"
    )

    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=_parse_weight,
        metavar="SOURCE=WEIGHT",
        help="others get 0",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=MixConfig.budget,
        help="words to take, as a multiple of the input's",
    )
    mix.add_argument(
        "--max-epochs",
        type=int,
        default=MixConfig.max_epochs,
        help="how often a document may be taken",
    )
    mix.add_argument("--seed", type=int, default=MixConfig.seed)

    tokenize = add_command("tokenize", _tokenize)
    tokenize.add_argument(
        "--vocabulary", required=True, help="a JSON file of the tokenizers library"
    )
    tokenize.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    tokenize.add_argument(
        "--wordwise",
        action="store_true",
        help="faster; only for tokenizers that drop white space",
    )
    return parser
