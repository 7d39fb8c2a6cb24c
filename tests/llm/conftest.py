import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, random_text, write_tables


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write tables with nulls in every column, duplicate rows and ids, a very long text, and internal column names."""
    languages = list(SYLLABLES) * 6
    docs = [
        (index, random_text(index, 60, lang), lang, "a.example", 1)
        for index, lang in enumerate(languages)
    ]
    docs += [
        (100 + index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, random_text(0, 700_000)])
    ]
    docs += [
        docs[0],
        docs[0],
        (1, random_text("twin", 60)),
        (None, random_text("no id", 60), "west"),
        (None,),
        (None,),
    ]
    pages = [
        (doc[0], None, doc[1:] and doc[1] and f"<p>{doc[1]}" or None) for doc in docs
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=docs,
        labels=[
            (0, 1),
            (0, 1),
            (1, 0),
            (1, 1),
            (2, None),
            (None, 1),
            (3, 0),
            (100, 1),
            (101, 0),
            (999, 1),
        ],
        benchmark=[
            (1, docs[2][1]),
            (1, docs[2][1]),
            (None, "one two"),
            (2, None),
            (3, ""),
        ],
        pages=pages,
        embeddings=[
            (doc[0], [len(str(doc)) % 7 / 9] * 64 if doc[1:] else None) for doc in docs
        ],
    )
