"""Tests for removing boilerplate lines repeated across a host's pages. All hosts and pages are synthetic."""

import random
from collections import Counter

from grantgraph.llm.boilerplate import BOILERPLATE_RATIO, MIN_PAGES, remove_boilerplate
from grantgraph.llm.columns import WHITE_SPACE
from grantgraph.llm.jobs import pages_without_boilerplate
from grantgraph.llm.web_pages import host_of, visible_text
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, with_colliding_columns

PAGES_SCHEMA = "page_id long, host string, text string"
RESULT_COLUMNS = ("page_id", "host", "text", "n_lines", "n_removed")


def reference_boilerplate_removal(pages: list[tuple], ratio: float) -> list[tuple]:
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter()
    rows = []
    for _, host, text in pages:
        lines = {line.strip(WHITE_SPACE) for line in (text or "").split("\n")} - {""}
        pages_per_line.update((host, line) for line in lines if host is not None)
    for page_id, host, text in pages:
        lines = [] if text is None else text.split("\n")
        counts = [pages_per_line[host, line.strip(WHITE_SPACE)] for line in lines]
        content_lines = [
            line
            for line, n in zip(lines, counts, strict=True)
            if n < MIN_PAGES or n / pages_per_host[host] <= ratio
        ]
        rows.append(
            (
                page_id,
                host,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return rows


def test_line_frequency_is_relative_to_host_page_count(spark):
    pages = [(n, "small", f"Menu\nstory {n}\n\n Menu\r") for n in range(3)]
    pages += [(n, "large", "Menu" if n < 3 else None) for n in range(6)] + [
        (0, "lone", "Menu\nMenu\nMenu")
    ]
    expected = [(n, "small", f"story {n}\n", 4, 2) for n in range(3)] + [
        (0, "lone", "Menu\nMenu\nMenu", 3, 0)
    ]
    expected += [
        (n, "large", "Menu", 1, 0) if n < 3 else (n, "large", None, 0, 0)
        for n in range(6)
    ]
    assert_rows(
        remove_boilerplate(make_df(spark, PAGES_SCHEMA, pages), ratio=0.5), expected
    )


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    lines = ["", " ", *(f"line {n}" for n in range(40))]
    texts = [
        "\n".join(rng.choices(lines, range(42), k=rng.randrange(12)))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS * 4
    pages = [
        (n or None, rng.choice(["hot"] * 4 + ["a", "b", "", None]), text)
        for n, text in enumerate(texts)
    ]
    pages += [(7, "long", "\n".join(map(str, range(n, 50_000 + n)))) for n in (0, 0, 9)]
    cleaned_df = remove_boilerplate(
        with_colliding_columns(make_df(spark, PAGES_SCHEMA, pages)), ratio=0.15
    )
    assert_rows(
        cleaned_df.select(*RESULT_COLUMNS), reference_boilerplate_removal(pages, 0.15)
    )
    assert collect_sorted_rows(cleaned_df.select("lines", "keys").distinct()) == [
        ("lines", "keys")
    ]


def test_sample_pages_are_cleaned_without_python_udfs_or_text_shuffle(spark, small_dir):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = collect_sorted_rows(
        pages_df.select(
            "page_id",
            host_of(pages_df.url).alias("host"),
            visible_text(pages_df.html).alias("text"),
        )
    )
    cleaned_df = pages_without_boilerplate(spark, small_dir)
    assert not any(
        operator in explain_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Exchange hashpartitioning")
    )
    assert_rows(cleaned_df, reference_boilerplate_removal(rows, BOILERPLATE_RATIO))


def test_extracts_host_and_visible_text(spark):
    host_cases = {
        "https://me@Blog.Example.org:80/a b?c": "blog.example.org",
        "//example.org#x": "example.org",
    }
    host_cases |= {"/relative": None, "": None, None: None}
    text_cases = {
        "<script>a='</p>'</script><P>one\n<b>two</b><br/><!-- <p>no --> 1 < 2 &amp;lt;": "one two\n1 < 2 &lt;"
    }
    text_cases |= {
        "kept<style>never closed": "kept",
        "<" * 50_000: "<" * 50_000,
        "": "",
        None: None,
    }
    for extract, cases in ((host_of, host_cases), (visible_text, text_cases)):
        input_df = make_df(spark, "value string", zip(cases))
        assert_rows(
            input_df.select("value", extract(input_df.value).alias("result")),
            cases.items(),
        )


def test_empty_input(spark):
    assert remove_boilerplate(make_df(spark, PAGES_SCHEMA, [])).count() == 0
