"""Test the HTML table parser against a standard library reference parser. Pages are synthetic."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.functions.html_table import table_rows
from tests.support import connect_duckdb

TABLE = '<table class="records-table">'


class ReferenceTreeParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.open = [Element("")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            SubElement(self.open[-1], "").text = data


def parse_reference_rows(html: str) -> list[list[str]]:
    tables = ReferenceTreeParser(html).open[0].iter("table")
    records_tables = [
        table for table in tables if "records-table" in table.get("class", "").split()
    ]
    bodies = [body for table in records_tables[:1] for body in table.iter("tbody")]
    return [
        ["".join(cell.itertext()).strip() for cell in row.iter("td")]
        for body in bodies[:1]
        for row in body.iter("tr")
    ]


@pytest.mark.parametrize(
    ("body", "rows"),
    [
        ("<tr><td> <a href='>'>A&amp;B</a>  C&nbsp;</td></tr>", [["A&B  C"]]),
        ("<tr><th>no cell</th><td></td></tr>", [[""]]),
        ("<tr><td>a<!-- </td><td> -->b</td></tr><tr></tr>", [["ab"], []]),
        ("<tr><td>&lt;b&gt; &amp;amp; 1 < 2</td></tr>", [["<b> &amp; 1 < 2"]]),
        ("<tr><td>a<td>b</tr><tr><td><i>c</td></tr>", [["ab", "b"], ["c"]]),
        ("<tr><td>a</p>b</td><td/></tr>", [["ab", ""]]),
        ("<tr><td>a<table><tr><td>b</td></tr></table></td></tr>", [["ab", "b"], ["b"]]),
        ("</tbody><tbody><tr><td>second body</td></tr>", []),
    ],
)
def test_extracts_cell_text(body, rows):
    assert table_rows(f"{TABLE}<tbody>{body}</tbody></table>") == rows


def test_ignores_comments_scripts_and_non_matching_tables():
    ignored_body = "<tbody><tr><td>decoy</td></tr></tbody></table>"
    page = (
        f"<!-- {TABLE}{ignored_body} --><script>'{TABLE}{ignored_body}'</script>"
        f'<table class="records-table-legend">{ignored_body}<table class="Records-Table">{ignored_body}'
        f'<table title="class=records-table">{ignored_body}'
        "<TABLE SUMMARY='a > b' CLASS='wide records-table'><TBODY><TR><TD>real</TD></TR></TBODY>"
    )
    assert table_rows(page) == [["real"]]


@pytest.mark.parametrize(
    "page", [None, "", "<p>None</p>", f"{TABLE}<tr><td>a</td></tr></table>"]
)
def test_pages_without_tbody_return_no_rows(page):
    assert table_rows(page) == []


TEXTS = [
    "a",
    " b ",
    "&amp;",
    "&nbsp;",
    "&#233;",
    "\n",
    "<br>",
    "<img alt='>'/>",
    "<!-- <td> -->",
]
TAGS = [
    *(
        f"<{slash}{name}>"
        for name in ("td", "TR", "tbody", "table", "div", "b")
        for slash in ("", "/")
    ),
    *(TABLE, "<td/>", "<th>h</th>", "<script></td></script>", "<span><b>c</b></span>"),
]
tag_soup = st.lists(st.sampled_from(TEXTS + TAGS), max_size=8).map("".join)
texts = st.lists(st.sampled_from(TEXTS), max_size=3).map("".join)
cells = st.lists((texts | texts | tag_soup).map("<td>{}</td>".format), max_size=3).map(
    "".join
)
bodies = st.lists(cells.map("<tr>{}</tr>".format), max_size=3).map("".join)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(before=tag_soup, body=bodies, after=tag_soup)
def test_matches_reference_parser_on_malformed_html(before, body, after):
    page = f"{before}{TABLE}<tbody>{body}</tbody>{after}"
    assert table_rows(page) == parse_reference_rows(page)


def test_matches_reference_parser_on_sample_pages(data_root):
    pages = (
        connect_duckdb(data_root / "sf0.01")
        .sql("SELECT html FROM result_pages WHERE ok")
        .fetchall()
    )
    for (page,) in pages:
        assert table_rows(page) == parse_reference_rows(page or "")
