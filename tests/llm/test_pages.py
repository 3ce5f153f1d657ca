"""Layout of HTML text, and the location of damage between archive replicas."""

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.html_text import extract_text, visible_text
from cardwatch.llm.warc_fixity import locate_damage, record_hashes, warc_records, with_offsets


@pytest.mark.parametrize(
    "html, text",
    [
        (None, None),
        ("", ""),
        ("a  b\n c", "a b c"),
        ("<p>One<p>Two <b>bo</b>ld<br>next", "One\n\nTwo bold\nnext"),
        ("<ul><li>a<li>b<ol><li>c</ol><li>d</ul>e", "- a\n- b\n  1. c\n- d\n\ne"),
        ("<table><tr><th>name<th>n<tr><td>a b<td>10<tr><td>long name<td>7</table>", "name       n\na b        10\nlong name  7"),
        ("<table><tr><td><table><tr><td>in<td>ner</table><td>x</table>", "in  ner  x"),
        ("<head><title>t</title><style>p{}</style></head><body>x<script>if (a<b) '</p>'</script>y", "xy"),
        ("<head><title>T</title><body>Text <b>more</b><br>end", "Text more\nend"),
        ("<head>\n<meta charset=x><title>T</title>\n<b>Bold</b> text", "Bold text"),
        ("<head><title>T</title><link href=x> Text<p>next", "Text\n\nnext"),
        ("<head><noframes><b>no</b></noframes><style>p{}</style></head>yes", "yes"),
        ("a<div hidden>b<p>c</div>d<span style='color:red; display: none'>e</span>f", "adf"),
        ("<a title='the hidden gem of Rome'>a</a> <p aria-label=\"our hidden costs\" data-x='style=display:none'>b", "a\n\nb"),
        ("<b style='backface-visibility: hidden'>a</b><b HIDDEN=''>b</b><b class=x style=display:none>c</b><b title='x'hidden>d</b>", "a"),
        ("x<pre>  a\n    b</pre>y", "x\n\n  a\n    b\n\ny"),
        ("1 &lt; 2 &amp; <!-- no > --> 3 <a title='a > b'>c</a> </div> d", "1 < 2 & 3 c d"),
        ("<dl><dt>t<dd>d</dl><select><option>p<option>q</select>", "t\nd\n\np\nq"),
        ("a < b <unfinished", "a < b <unfinished"),
        (f"<img src='data:{'x' * 5000}'>Visible text <a href='y'>link</a>", "Visible text link"),
        (f'<i data-x="{"> " * 5000}">a</i> b <i title="c">d</i>', "a b d"),
        ('<a href="x"">stray</a> <a href=y">mark</a> <a href="z">s</a>', "stray mark s"),
        ('<a href="x>never closed</a>', "never closed"),
        ("a<script>x</scripts></script foo>b<style></style/>c", "abc"),
        ("a<dialog>b</dialog><dialog open>c</dialog>", "a\nc"),
        ("<details>no<summary>more</summary>no<p>no<summary>no</summary></details><details open><summary>s</summary>yes</details>", "more\ns\nyes"),
        ("<ruby>kan<rp>(</rp><rt>ji</rt><rp>)</rp></ruby>", "kanji"),
        ("a<div style='visibility:hidden'>b<b style='visibility: visible'>c</b>d<i>e</i></div>f", "a\nc\nf"),
        ("<table><tr><td colspan=2>both<td>c<tr><td>long a<td>b<td>c<tr><td>a<td colspan='2'>b and c</table>", "both       c\nlong a  b  c\na       b and c"),
        (f"<table><tr><td>{'w' * 90}<td>b<tr><td>a<td>b</table>", f"{'w' * 90}  b\na{' ' * 91}b"),
    ],
)
def test_layout(html, text):
    assert visible_text(html) == text


def test_very_deep_and_broken_pages_take_little_time():
    assert visible_text("<div>" * 100_000 + "x") == "x"
    assert visible_text("<div>" * 50_000 + "<li>x" * 50_000).count("x") == 50_000
    assert len(visible_text(f"<table><tr><td>{'w' * 100_000}<td>b" + "<tr><td>a<td>b" * 10_000)) < 1_000_000
    assert visible_text("<a title='" * 20_000 + ">") is not None
    assert visible_text("<a b='>' " * 100_001 + '<a b=">') is not None
    assert visible_text("<a b=' " + '<a b="> ' * 100_001) is not None


def test_text_column(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (2, None)], "page_id long, html string")
    assert [r[0] for r in pages.orderBy("page_id").select(extract_text(F.col("html"))).collect()] == ["a", None]


def test_damaged_records_are_located(spark):
    pages = spark.createDataFrame([(k, f"http://x/{k}", None if k % 50 == 0 else f"<p>{k}" * (k % 400)) for k in range(3000)], "page_id long, url string, html string")
    records = warc_records(pages, archive_pages=1000)
    original = with_offsets(record_hashes(records)).cache()
    changed = records.withColumn("content", F.when(F.col("page_id").isin(5, 1700), F.lit(b"made up")).otherwise(F.col("content")))
    copy = record_hashes(changed).join(original.select("page_id", "offset"), "page_id").where("page_id not in (77, 1999)")
    want = {5: "changed", 1700: "changed", 77: "missing", 1999: "missing"}
    place = {(r["archive"], r["offset"]): r["page_id"] for r in original.collect()}
    assert {place[r["archive"], r["offset"]]: r["damage"] for r in locate_damage(original, copy).collect()} == want
    assert {r["damage"] for r in locate_damage(copy, original).collect()} == {"changed", "extra"}
    assert locate_damage(original, original).count() == 0
    assert locate_damage(original.limit(0), original.limit(0)).count() == 0
    assert locate_damage(original, original.limit(0)).count() == 3000


def test_records_after_a_lost_one_are_sound(spark):
    pages = spark.createDataFrame([(k, f"http://x/{k}", f"<p>{k}" * 50) for k in range(1000)], "page_id long, url string, html string")
    hashes = record_hashes(warc_records(pages))
    original = with_offsets(hashes).cache()
    damage = locate_damage(original, with_offsets(hashes.where("page_id <> 77"))).collect()
    assert [tuple(r)[1:] for r in damage] == [(original.where("page_id = 77").first()["offset"], "missing")]
