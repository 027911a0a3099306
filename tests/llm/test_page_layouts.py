"""Main text of hand-made pages whose layout names nothing, and of damaged pages.  All pages are invented."""

import time

from stallsight.llm import page_text, repeated_passages

TEXT = ["Bridge planned", "The council met on Tuesday to discuss the new bridge over the river, which has been planned for more than ten years.",
        "Work will start in spring, said the mayor, and should take about two years if the weather allows it and funds hold out."]
ARTICLE = f"<h1>{TEXT[0]}</h1><p>{TEXT[1]}</p><p>{TEXT[2]}</p>"
RIGHTS = "© 2024 All rights reserved"


def test_layouts_without_telling_names_give_their_article():
    pages = [
        f"<html><body><div class='x7k'><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></div><div class='zq-block'>{ARTICLE}</div><div>{RIGHTS}</div></body></html>",
        f"<html><body><div><a href=/>Home</a> <a href=/a>About</a></div><div>{ARTICLE}</div><div>{RIGHTS}</div></body></html>",
        f"<html><body><table><tr><td colspan=2><a href=/>Home</a></td></tr><tr><td><a href=/n>News</a><br><a href=/c>Contact</a></td><td>{ARTICLE}</td></tr>"
        "</table></body></html>",
        f"<html><body>{ARTICLE}</body></html>"]
    assert page_text.main_texts(page_text.fitted(), pages) == ["\n".join(TEXT)] * len(pages)


def test_unclosed_markup_takes_time_in_proportion_and_hides_what_it_should():
    start = time.perf_counter()
    for broken in ("<b ", "<b '", '<b ">" ', "<script ", "<"):
        page_text.blocks(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 20
    texts = lambda page: [b[1] for b in page_text.blocks(page)]
    assert texts("<p>a</p>b<!-- c > d") == ["a", "b"] == texts("<p>a</p>b<script>if (c > d)") == texts("<p>a</p>b<!-- c")
    assert texts("<p>a</p><!-- x -->b") == ["a", "b"] == texts("<p>a</p><script>x > y</script>b")
    assert texts("1 < 2 <p>a <b title='x > y'>c</b>") == ["1 < 2", "a c"]


def test_passages_go_whatever_other_columns_are_called(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, f"a {passage} b", 7, "x", None), (2, f"{passage} c", 8, None, "y"), (3, None, 9, "z", "z")],
                                 "doc_id long, text string, doc long, rows string, _cut string")
    got = {r["doc_id"]: (r["kept"], r["doc"], r["rows"]) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == {1: ("a b", 7, "x"), 2: ("c", 8, None), 3: ("", 9, "z")}
