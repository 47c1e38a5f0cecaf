"""Row-by-row reference implementations, using only the standard library, of logic that SQL can't express."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from html.parser import HTMLParser
from itertools import product
from xml.etree.ElementTree import Element, SubElement

from cvelake import schemas
from tests.tables import read_rows

SITE_URL = "https://vulnwatch.example"
CVSS_VERSIONS = ("CVSS 2.0", "CVSS 3.0", "CVSS 3.1", "CVSS 4.0")
BOOLEAN_FLAGS = dict.fromkeys(
    "true,yes,yes !,y,1,remote,remotely exploitable,available".split(","), True
) | dict.fromkeys(
    "false,no,n,0,local,not remotely exploitable,unavailable,na,n/a,-,".split(","),
    False,
)


def timestamp(text: str | None) -> datetime | None:
    text = (text or "").strip().upper()
    formats = [
        "%Y-%m-%d",
        *(
            f"%Y-%m-%d{separator}%H:%M:%S{fraction}"
            for separator, fraction in product("T ", ["", ".%f"])
        ),
    ]
    if text[:1].isalpha():
        text = (
            text.replace(".", "")
            .replace("SEPT ", "SEP ")
            .replace("NOON", "12 PM")
            .replace("MIDNIGHT", "12 AM")
        )
        formats = [
            f"{month} %d, %Y{time}"
            for month, time in product(["%b", "%B"], ["", ", %I %p", ", %I:%M %p"])
        ]
    for fmt in formats:
        with suppress(ValueError):
            return datetime.strptime(text, fmt)
    return None


def parse_entries(value: object) -> list[dict]:
    candidates = value if isinstance(value, list) else [value or None]
    return [candidate for candidate in candidates if isinstance(candidate, dict)]


def read_cve_ids(folder: str, *specs: schemas.TableSpec) -> set[str]:
    return {row["cve_id"] for spec in specs for row in read_rows(folder, spec)}


def build_bronze_rows(folder: str, records: Iterable[dict]) -> list[dict]:
    """Return the first record of each new CVE as a bronze row, with the JSON columns parsed."""
    seen_ids = read_cve_ids(folder, schemas.BRONZE) | {None, ""}
    inserted = []
    for row in map(_to_bronze_row, records):
        if row["cve_id"] not in seen_ids:
            seen_ids.add(row["cve_id"])
            inserted.append(row)
    return inserted


def is_valid_for_silver(row: dict) -> bool:
    return bool(
        timestamp(row["published_date"])
        and timestamp(row["last_modified"])
        and row["score_entries"]
    )


def read_feed_files(folder: str) -> Iterator[tuple[str, int, list[dict] | None]]:
    """Yield the file name, year and CVE ID rows of each feed archive. The rows are None if it is unreadable."""
    for file in sorted(
        read_rows(folder, schemas.DATA_FILES), key=lambda file: file["file_name"]
    ):
        name_match = re.fullmatch(r"feed-(\d{4})-.*\.json\.zip", file["file_name"])
        if name_match and 2002 <= int(name_match[1]) <= 2025:
            yield name_match[0], int(name_match[1]), _parse_feed_rows(
                file["file_bytes"]
            )


def read_backup_records(folder: str) -> Iterator[dict]:
    for file in sorted(
        read_rows(folder, schemas.DATA_FILES), key=lambda file: file["file_name"]
    ):
        if re.fullmatch(r"backup-.*\.csv", file["file_name"]):
            with suppress(UnicodeDecodeError):
                for row in csv.DictReader(
                    io.StringIO(file["file_bytes"].decode(), newline="")
                ):
                    if None not in row:
                        json_fields = {
                            name: row.get(name) or "[]"
                            for name in ("affected_products", "cvss_scores")
                        }
                        yield row | json_fields | {"legacy_source": row.get("source")}


def pages(folder: str, kind: str) -> list[dict]:
    """Return the successfully fetched pages of the given kind in fetch order, with the parsed HTML in `tree`."""
    fetches = sorted(
        read_rows(folder, schemas.SITE_PAGES), key=lambda page: page["fetch_id"]
    )
    valid_pages = (
        page
        for page in fetches
        if (page["http_status"] or 999) < 400 and page["html"] is not None
    )
    return [
        page | {"tree": _TreeBuilder(page["html"]).open[0]}
        for page in valid_pages
        if page["page_kind"] == kind
    ]


def get_first_page_by_url(folder: str) -> dict[str, dict]:
    return {page["url"]: page for page in reversed(pages(folder, "detail"))}


def parse_search_results(folder: str) -> Iterator[dict]:
    for page in pages(folder, "search"):
        results_div = _first_or_empty(
            page["tree"].findall(".//div[@id='searchResults']")
        )
        for position, result in enumerate(
            results_div.findall(".//div[@class='row align-items-start mb-4']"), 1
        ):
            link = _first_or_empty(
                _find_all(_first_or_empty(_find_all(result, "h5")), "a")
            )
            if _text(link) and link.get("href"):
                url = SITE_URL + link.get("href")
                yield dict(
                    fetch_id=page["fetch_id"],
                    result_position=position,
                    cve_id=_text(link),
                    url=url,
                )


def parse_page_fields(page: dict) -> dict:
    tree = page["tree"]
    card_texts = (
        _text(_first_or_empty(_find_all(card, "p", "card-text")))
        for card in _find_all(tree, "div", "card-body")
    )
    boxes = {
        _get_box_field_name(box): box for box in _find_all(tree, "div", "col-lg-3")
    }
    box_fields = ("published_date", "last_modified", "remotely_exploit")
    return dict(
        fetch_id=page["fetch_id"],
        url=page["url"],
        cve_id=_text(_first_or_empty(tree.findall(".//h5[@class='fs-36 mb-1']"))),
        title=_text(_first_or_empty(tree.findall(".//h5[@class='text mt-2']"))),
        description=next(
            (
                text
                for text in card_texts
                if text[50:] and "vulnerability" in text.lower()
            ),
            "",
        ),
        **{
            name: _text(
                _first_or_empty(
                    _find_all(boxes.get(name, _EMPTY_ELEMENT), "h6", "text-truncate")
                )
            )
            for name in box_fields
        },
        source_identifier=_parse_contact(
            boxes.get("source_identifier", _EMPTY_ELEMENT)
        ),
        category=_text(
            _first_or_empty(
                _find_all(
                    _first_or_empty(_find_all(tree, "div", "alert-dark")), "strong"
                )
            )
        ),
    )


def parse_page_ratings(page: dict) -> list[dict]:
    tables = _find_all(page["tree"], "table", "table-borderless")
    table = _first_or_empty(
        [
            table
            for table in tables
            if {"Score", "Vector"} <= set(map(_text, table.findall(".//thead//th")))
        ]
    )
    ratings = [_parse_rating(*cells[:7]) for cells in _cells(table) if cells[6:]]
    return [
        rating
        for rating in ratings
        if any(rating[name] for name in ("score", "version", "vector"))
    ]


def parse_page_products(page: dict) -> list[dict]:
    tree = page["tree"]
    heading = _first_or_empty(
        [
            heading
            for heading in _find_all(tree, "h5")
            if "Affected Products" in _text(heading)
        ]
    )
    anchors = (heading, _first_or_empty(_find_all(tree, "table", "table-nowrap")))
    cards_innermost_first = _find_all(tree, "div", "card-body")[::-1]
    section = _first_or_empty(
        [
            card
            for anchor in anchors
            for card in cards_innermost_first
            if anchor in card.iter()
        ]
    )
    has_no_products = "No affected product" in _text(
        _first_or_empty(_find_all(section, "p", "text-warning"))
    )
    body = _first_or_empty(
        _find_all(_first_or_empty(_find_all(section, "table", "table-nowrap")), "tbody")
    )
    rows = [
        list(map(_text, cells[:3]))
        for cells in _cells(body)
        if cells[2:] and not has_no_products
    ]
    return [
        dict(zip(("id", "vendor", "product"), texts))
        for texts in rows
        if any(texts[1:])
    ]


def page_record(page: dict) -> dict:
    return parse_page_fields(page) | dict(
        cvss_scores=json.dumps(parse_page_ratings(page)),
        affected_products=json.dumps(parse_page_products(page)),
    )


def decode_obfuscated_emails(tree: Element) -> list[str]:
    email_nodes = (
        node
        for node in tree.iterfind(".//*[@data-cfemail]")
        if "__cf_email__" in node.get("class", "")
    )
    hex_strings = [
        node.get("data-cfemail") for node in email_nodes if node.tag in ("a", "span")
    ]
    payloads = [
        (
            bytes.fromhex(hex_string)
            if re.fullmatch("([0-9a-fA-F]{2})+", hex_string)
            else b""
        )
        for hex_string in hex_strings
    ]
    return [
        bytes(byte ^ payload[0] for byte in payload[1:]).decode("latin-1").strip()
        for payload in payloads
    ]


_EMPTY_ELEMENT = Element("nothing")


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.open, self.piece = [Element("page")], None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {
            name: " ".join(value.split()) if name == "class" else value or ""
            for name, value in attrs
        }
        node, self.piece = SubElement(self.open[-1], tag, attributes), None
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        self.open, self.piece = self.open[: depths[-1]] if depths else self.open, None

    def handle_comment(self, data):
        self.piece = None

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            if self.piece is None:
                self.piece = SubElement(self.open[-1], "piece")
            self.piece.text = (self.piece.text or "") + data


def _find_all(node: Element, tag: str, css_class: str | None = None) -> list[Element]:
    return [
        element
        for element in node.findall(f".//{tag}")
        if css_class in (None, *element.get("class", "").split())
    ]


def _first_or_empty(nodes: list[Element]) -> Element:
    return nodes[0] if nodes else _EMPTY_ELEMENT


def _text(node: Element, separator: str = "") -> str:
    return separator.join(filter(None, map(str.strip, node.itertext())))


def _cells(table: Element) -> list[list[Element]]:
    return [_find_all(row, "td") for row in _find_all(table, "tr")]


def _parse_contact(node: Element) -> str:
    scheme, _, address = (
        _first_or_empty(node.findall(".//a[@href]")).get("href", "").partition(":")
    )
    return "".join(decode_obfuscated_emails(node)[:1]) or (
        address.strip() if scheme.lower() == "mailto" else _text(node, " ")
    )


def _get_box_field_name(box: Element) -> str | None:
    label = _text(
        _first_or_empty(_find_all(box, "p", "mb-1") + _find_all(box, "p", "mb-2"))
    )
    field_by_keyword = dict(
        Published="published_date",
        Date="published_date",
        Modified="last_modified",
        Exploit="remotely_exploit",
        Remote="remotely_exploit",
        Source="source_identifier",
    )
    return next(
        (field for keyword, field in field_by_keyword.items() if keyword in label), None
    )


def _parse_rating(
    score, version, severity, vector, exploitability, impact, source
) -> dict:
    input_values = [
        field.get("value", "").strip() for field in _find_all(vector, "input")
    ]
    return dict(
        score=next(map(_text, _find_all(score, "b")), None),
        version=_text(version),
        severity=_text(severity),
        vector=[*input_values, _text(vector)][0],
        exploitability_score=_text(_first_or_empty(_find_all(exploitability, "b")))
        or None,
        impact_score=_text(_first_or_empty(_find_all(impact, "b"))) or None,
        source_identifier=_parse_contact(source) or None,
    )


def _parse_json(text: str | None) -> object:
    try:
        return None if text is None else json.loads(text)
    except ValueError:
        return []


def _to_bronze_row(record: dict) -> dict:
    raw = {name: record.get(name) for name in schemas.RECORD_FIELDS}
    if raw["source_identifier"] is None:
        raw["source_identifier"] = record.get("legacy_source")
    products = _parse_json(raw["affected_products"])
    scores = _parse_json(raw["cvss_scores"])
    for entry in parse_entries(scores) if isinstance(scores, list) else ():
        if entry.keys() & {"source", "source_identifier"} == {"source"}:
            entry["source_identifier"] = entry.pop("source")
    trimmed = {name: text and text.strip() for name, text in raw.items()}
    return {
        name: None if text in ("nan", "None") else text
        for name, text in trimmed.items()
    } | dict(
        remotely_exploit=BOOLEAN_FLAGS.get(
            str(raw["remotely_exploit"]).strip().lower()
        ),
        affected_products=products,
        cvss_scores=scores,
        score_entries=len(parse_entries(scores)),
        product_entries=len(parse_entries(products)),
    )


def _parse_feed_rows(content: bytes) -> list[dict] | None:
    try:
        archive = zipfile.Path(io.BytesIO(content))
        first_member = next(
            member for member in archive.iterdir() if member.suffix == ".json"
        )
        feed = json.loads(first_member.read_bytes().decode())
    except (zipfile.BadZipFile, StopIteration, ValueError):
        return None
    vulnerabilities = feed.get("vulnerabilities") if isinstance(feed, dict) else None
    items = parse_entries(
        vulnerabilities if isinstance(vulnerabilities, list) else feed
    )
    json_keys = dict(
        cve_id="id",
        published="published",
        last_modified="lastModified",
        source_identifier="sourceIdentifier",
    )
    cves = [
        item["cve"] for item in items if item.get("cve", {}).keys() & json_keys.values()
    ]
    cves = cves or [{"id": item["id"]} for item in items if "id" in item]
    rows = [
        {
            name: None if cve.get(key) is None else str(cve[key])
            for name, key in json_keys.items()
        }
        for cve in cves
    ]
    trimmed = [row | {"cve_id": (row["cve_id"] or "").strip()} for row in rows]
    return (
        [row for row in trimmed if row["cve_id"].startswith("CVE-")] if rows else None
    )
