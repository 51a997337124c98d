import os

import pytest

from starloom.llm.cli import main
from starloom.llm.token_store import read_token_store
from tests.llm.corpora import to_multiset, make_document, generate_prose, write_corpus


def run_chained_commands(folder, table, *commands):
    """Run each command on the previous command's output and return the final output path."""
    path = f"{folder}/{table}.parquet"
    for name, *options in commands:
        main([name, path, path := f"{folder}/{name}", *options])
    return path


def test_commands_can_be_chained(spark, tmp_path):
    item = generate_prose("item", 30)
    passage = generate_prose("passage", 20)
    footer = "\n".join(generate_prose(line, 3) for line in "abc")
    first = f"{passage} MIT License {generate_prose(1, 60)}\n{footer}"
    second = generate_prose(2, 60)
    third = generate_prose(3, 60)
    rows = [
        make_document(1, first),
        make_document(2, f"{second}\n{footer}"),
        make_document(3, f"{third} {passage}"),
        make_document(4, first),
        make_document(5, "short"),
    ]
    rows += [
        make_document(6, f"{generate_prose(6, 60)} {item}"),
        make_document(7, generate_prose(7, 60), source="unwanted"),
    ]
    folder = write_corpus(tmp_path, rows, [(1, item)])
    tokens_path = run_chained_commands(
        folder,
        "documents",
        ["quality"],
        ["dedup-documents"],
        ["decontaminate", "--benchmark", f"{folder}/benchmark.parquet"],
        ["licenses"],
        ["dedup-lines"],
        ["dedup-passages"],
        ["mix", "--weights", "web=1", "--max-epochs", "1"],
        [
            "tokenize",
            "--vocabulary",
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
            "--end-id",
            "50256",
        ],
    )
    expected = [(1, " ".join(first.split()), ["mit"]), (2, second, []), (3, third, [])]
    mixed_df = spark.read.parquet(f"{folder}/mix").select(
        "doc_id", "text", "lang", "source", "n_chars", "labels"
    )
    assert sorted(mixed_df.collect()) == [
        (*make_document(doc_id, text), labels) for doc_id, text, labels in expected
    ]
    token_rows = read_token_store(spark, tokens_path).collect()
    assert sorted((row.doc_id, row.ids[-1]) for row in token_rows) == [
        (1, 50256),
        (2, 50256),
        (3, 50256),
    ]


def test_extracts_documents_from_pages_and_identifies_language(spark, tmp_path):
    article = generate_prose("article", 40, "fr")
    labelled_rows = [
        make_document(i, generate_prose(i, 40, lang), lang)
        for i in range(10)
        for lang in ("de", "fr")
    ]
    folder = write_corpus(
        tmp_path,
        labelled_rows,
        pages=[(7, "//a.example/", f"<nav>Home</nav><article>{article}")],
    )
    output_path = run_chained_commands(
        folder,
        "pages",
        ["extract"],
        ["languages", "--labelled", f"{folder}/documents.parquet"],
    )
    result_df = spark.read.parquet(output_path).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    assert to_multiset(result_df) == to_multiset([make_document(7, article, "fr")])
    with pytest.raises(SystemExit, match="no text with a language"):
        main(["languages", f"{folder}/extract", f"{folder}/unlabelled"])


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["licenses", f"{write_corpus(tmp_path)}/documents.parquet", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
