"""Extract CVE records, search results and obfuscated email addresses from stored vulnerability site pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cvelake.defaults import SITE_URL
from cvelake.functions.markup import (
    IS_OBFUSCATED_EMAIL,
    ELEMENTS_COLUMN,
    contact,
    find_descendant,
    find_descendants,
    element,
    matches_exact_element,
    find,
    find_all,
    find_last,
    all_descendants,
    find_closest_ancestor,
    text,
    decode_obfuscated_email,
)
from cvelake.functions.sql import columns, case_when, let, literal, alias_expressions
from cvelake.functions.text import trim
from cvelake.operators.html_elements import with_elements
from cvelake.operators.keys import first_per_key
from cvelake.operators.sizing import repartition_if_needed
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage_table
from cvelake.schemas import RECORD_FIELDS

# Label regex for each info box on a detail page. The first matching pattern takes precedence.
INFO_LABELS = {
    "published_date": "Published|Date",
    "last_modified": "Modified",
    "remotely_exploit": "Exploit|Remote",
    "source_identifier": "Source",
}

# The description is the first card text that exceeds this length and contains this keyword.
DESCRIPTION_LENGTH_THRESHOLD = 50
DESCRIPTION_KEYWORD = "vulnerability"

_CELL_EXPRS = [f"cells[{index}]" for index in range(7)]


def filter_usable_pages(site_pages: DataFrame, page_kind: str) -> DataFrame:
    """Return the successfully fetched pages of the given kind, `detail` or `search`."""
    return site_pages.filter(
        f"page_kind = {literal(page_kind)} AND http_status < 400 AND html IS NOT NULL"
    )


def parse_pages(site_pages: DataFrame, page_kind: str) -> DataFrame:
    """Parse every usable page of the given kind into `fetch_id`, `url`, `elements` and `texts`."""
    return _parse_html(filter_usable_pages(site_pages, page_kind), site_pages)


def parse_first_detail_pages(site_pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Like `parse_pages`, but parse only the earliest usable detail page for each of the distinct `urls`.

    Candidate fetches are selected using only the narrow columns, so `html` is read only within their id range.
    """
    fetches = site_pages.filter("page_kind = 'detail' AND http_status < 400").select(
        "fetch_id", "url"
    )
    fetch_ids = stage_table(
        salted_join(fetches, urls.select("url"), "url", "fetch_id", "left_semi").select(
            "fetch_id"
        )
    )
    min_id, max_id = fetch_ids.selectExpr("min(fetch_id)", "max(fetch_id)").first()
    details = filter_usable_pages(site_pages, "detail").filter(
        f"fetch_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
    )
    matched_pages = details.select("fetch_id", "url", "html").join(
        fetch_ids, "fetch_id", "left_semi"
    )
    return _parse_html(first_per_key(matched_pages, ["url"], ["fetch_id"]), site_pages)


def extract_detail_records(
    parsed_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Extract `fetch_id` and `fields` from each parsed detail page. Missing text is ''; lists are typed arrays."""
    label = text(
        f"coalesce({find_descendant('box', 'p', 'mb-1')}, {find_descendant('box', 'p', 'mb-2')})"
    )
    field = let(
        "label",
        label,
        case_when(
            {name: f"label RLIKE '{pattern}'" for name, pattern in INFO_LABELS.items()}
        ),
    )
    elements_df = parsed_df.selectExpr(
        "*",
        *alias_expressions(
            divs=find_all(ELEMENTS_COLUMN, element("div")),
            headings=find_all(ELEMENTS_COLUMN, element("h5")),
            tables=find_all(ELEMENTS_COLUMN, element("table")),
        ),
    )
    sections_df = elements_df.selectExpr(
        "*",
        *alias_expressions(
            cards=find_all("divs", element("div", "card-body")),
            boxes=f"transform({find_all('divs', element('div', 'col-lg-3'))}, box -> struct({field} AS field, box))",
        ),
    )
    text_exprs = dict(
        cve_id=text(find("headings", matches_exact_element("h5", "fs-36 mb-1"))),
        title=text(find("headings", matches_exact_element("h5", "text mt-2"))),
        description=_description_expr(),
        published_date=_info_box_value_expr("published_date"),
        last_modified=_info_box_value_expr("last_modified"),
        remotely_exploit=_info_box_value_expr("remotely_exploit"),
        source_identifier=contact(_info_box_expr("source_identifier")),
        category=text(
            find_descendant(find("divs", element("div", "alert-dark")), "strong")
        ),
    )
    field_exprs = {name: f"coalesce({expr}, '')" for name, expr in text_exprs.items()}
    field_exprs |= dict(
        affected_products=_affected_products_expr(),
        cvss_scores=_cvss_scores_expr(),
        url="url",
    )
    return sections_df.selectExpr(
        "fetch_id", *alias_expressions(**{name: field_exprs[name] for name in fields})
    )


def explode_list_entries(parsed_df: DataFrame, field: str) -> DataFrame:
    """Explode a list field of each parsed detail page into one row per entry, with its 1-based position."""
    entries = extract_detail_records(parsed_df, [field]).selectExpr(
        "fetch_id", f"posexplode_outer({field}) AS (index, entry)"
    )
    return entries.filter("index IS NOT NULL").selectExpr(
        "fetch_id", "index + 1 AS entry_position", "entry.*"
    )


def extract_search_results(parsed_df: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Extract the CVE id and detail page URL of each search result.

    Results without a usable link are dropped but still count towards `result_position`.
    """
    result_list = find(ELEMENTS_COLUMN, "n.tag = 'div' AND n.id = 'searchResults'")
    results = find_all(
        all_descendants(result_list),
        matches_exact_element("div", "row align-items-start mb-4"),
    )
    link = let(
        "link",
        find_descendant(find_descendant("result", "h5"), "a"),
        f"struct({text('link')} AS cve_id, link.href)",
    )
    links = parsed_df.selectExpr(
        "fetch_id",
        f"posexplode(transform({results}, result -> {link})) AS (index, link)",
    )
    return links.filter("link.cve_id != '' AND link.href != ''").selectExpr(
        "fetch_id",
        "index + 1 AS result_position",
        "link.cve_id",
        f"{literal(site_url)} || link.href AS url",
    )


def count_masked_addresses(parsed_df: DataFrame) -> DataFrame:
    """Count occurrences and distinct pages per obfuscated email address. Malformed addresses are grouped under ''."""
    obfuscated_df = parsed_df.selectExpr(
        "fetch_id",
        f"explode({find_all(ELEMENTS_COLUMN, IS_OBFUSCATED_EMAIL)}.masked) AS masked",
    )
    addresses = obfuscated_df.selectExpr(
        "fetch_id", f"{decode_obfuscated_email('masked')} AS address"
    )
    return addresses.groupBy("address").agg(
        *columns(occurrences="count(*)", page_count="count(DISTINCT fetch_id)")
    )


def _parse_html(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    return with_elements(
        repartition_if_needed(
            pages.select("fetch_id", "url", "html"), "fetch_id", site_pages
        )
    )


def _description_expr() -> str:
    card_texts = (
        f"transform(cards, card -> {text(find_descendant('card', 'p', 'card-text'))})"
    )
    return find(
        card_texts,
        f"length(n) > {DESCRIPTION_LENGTH_THRESHOLD} AND n RLIKE '(?i){DESCRIPTION_KEYWORD}'",
    )


def _info_box_expr(field: str) -> str:
    """Build an expression for the info box of `field`. If several boxes match, the last one is used."""
    return find_last("boxes", f"n.field = '{field}'") + ".box"


def _info_box_value_expr(field: str) -> str:
    return text(find_descendant(_info_box_expr(field), "h6", "text-truncate"))


def _table_entries_expr(
    table: str, min_cells: int, fields: dict[str, str], telling: tuple[str, ...]
) -> str:
    """Build an expression for an array with one struct of `fields` per HTML table row.

    Rows are skipped if they have fewer than `min_cells` cells or if all the fields named in `telling` are empty.
    """
    rows = f"transform({find_descendants(table, 'tr')}, tr -> {find_descendants('tr', 'td')})"
    complete_rows = f"filter({rows}, cells -> size(cells) >= {min_cells})"
    entries = f"transform({complete_rows}, cells -> struct({', '.join(alias_expressions(**fields))}))"
    has_text = " OR ".join(f"entry.{name} != ''" for name in telling)
    return f"coalesce(filter({entries}, entry -> {has_text}), array())"


def _cvss_scores_expr() -> str:
    headers = f"transform({find_descendants(find_descendant('candidate', 'thead'), 'th')}, th -> {text('th')})"
    is_cvss_table = f"array_except(array('Score', 'Vector'), {headers}) = array()"
    candidates = find_all("tables", element("table", "table-borderless"))
    table = f"get(filter({candidates}, candidate -> {is_cvss_table}), 0)"
    score, version, severity, vector, exploitability, impact, source = _CELL_EXPRS
    input_value = trim("coalesce(field.value, '')")
    fields = dict(
        score=text(find_descendant(score, "b")),
        version=text(version),
        severity=text(severity),
        vector=let(
            "field",
            find_descendant(vector, "input"),
            f"if(field IS NULL, {text(vector)}, {input_value})",
        ),
        exploitability_score=_null_if_empty(text(find_descendant(exploitability, "b"))),
        impact_score=_null_if_empty(text(find_descendant(impact, "b"))),
        source_identifier=_null_if_empty(contact(source)),
    )
    return _table_entries_expr(
        table, len(_CELL_EXPRS), fields, telling=("score", "version", "vector")
    )


def _affected_products_expr() -> str:
    heading = f"get(filter(headings, heading -> contains({text('heading')}, 'Affected Products')), 0)"
    fallback_table = find("tables", element("table", "table-nowrap"))
    section = f"coalesce({find_closest_ancestor(heading, 'cards')}, {find_closest_ancestor(fallback_table, 'cards')})"
    has_no_products = f"contains({text(find('section', element('p', 'text-warning')))}, 'No affected product')"
    body = find_descendant(find("section", element("table", "table-nowrap")), "tbody")
    fields = dict(
        id=text(_CELL_EXPRS[0]),
        vendor=text(_CELL_EXPRS[1]),
        product=text(_CELL_EXPRS[2]),
    )
    table = let(
        "section", all_descendants(section), f"if({has_no_products}, NULL, {body})"
    )
    return _table_entries_expr(
        table, len(fields), fields, telling=("vendor", "product")
    )


def _null_if_empty(expr: str) -> str:
    return let("value", expr, "if(value = '', NULL, value)")
