"""SQL expressions for querying HTML elements and their text in the columns added by `with_elements`.

`elements` is an array of elements, and `predicate` is a condition on the element `n`. Searching
or reading a missing element returns null.
"""

from cvelake.functions.sql import let, literal
from cvelake.functions.text import trim

ELEMENTS_COLUMN = "elements"

# Matches the markup that the site's email protection uses for obfuscated addresses.
IS_OBFUSCATED_EMAIL = "n.masked IS NOT NULL AND n.tag IN ('a', 'span') AND contains(n.classes, '__cf_email__')"


def element(tag: str, css_class: str | None = None) -> str:
    """Build a predicate matching `tag` elements that have `css_class`, if given, among their classes."""
    class_filter = f" AND contains(n.classes, ' {css_class} ')" if css_class else ""
    return f"n.tag = '{tag}'{class_filter}"


def matches_exact_element(tag: str, classes: str) -> str:
    """Build a predicate matching `tag` elements with exactly these classes, in this order."""
    return f"n.tag = '{tag}' AND n.classes = ' {classes} '"


def find_all(elements: str, predicate: str) -> str:
    return f"filter({elements}, n -> {predicate})"


def find(elements: str, predicate: str) -> str:
    return f"get({find_all(elements, predicate)}, 0)"


def find_last(elements: str, predicate: str) -> str:
    return f"try_element_at({find_all(elements, predicate)}, -1)"


def all_descendants(node: str) -> str:
    """Return all descendants of `node`. Slicing by position makes the cost scale with the subtree, not the page."""
    return _bind_node(
        node,
        f"slice({ELEMENTS_COLUMN}, {{0}}.position + 1, {{0}}.last_position - {{0}}.position)",
    )


def text(node: str, separator: str = "") -> str:
    """Join an element's trimmed text nodes with `separator`."""
    text_nodes = "slice(texts, {0}.first_text, {0}.last_text - {0}.first_text + 1)"
    return _bind_node(node, f"array_join({text_nodes}, '{separator}')")


def find_descendant(node: str, tag: str, css_class: str | None = None) -> str:
    return find(all_descendants(node), element(tag, css_class))


def find_descendants(node: str, tag: str) -> str:
    return find_all(all_descendants(node), element(tag))


def find_closest_ancestor(node: str, elements: str) -> str:
    """Return the closest ancestor of `node` among `elements`."""
    return let(
        "held",
        node,
        find_last(
            elements, "held.position > n.position AND held.position <= n.last_position"
        ),
    )


def decode_obfuscated_email(hex_text: str) -> str:
    """Decode an obfuscated email address, using the first byte as the XOR key. Return '' if it is malformed."""
    hex_pattern = literal(r"^(?:[0-9a-fA-F]{2})++\z")
    byte_values = f"transform(split(decode(unhex({hex_text}), 'ISO-8859-1'), ''), letter -> ascii(letter))"
    decoded_chars = (
        "transform(slice(codes, 2, size(codes)), code -> chr(code ^ codes[0]))"
    )
    address = trim(let("codes", byte_values, f"array_join({decoded_chars}, '')"))
    return f"if({hex_text} RLIKE {hex_pattern}, {address}, '')"


def contact(node: str) -> str:
    """Extract an element's contact: the obfuscated email, falling back to the mailto target, then the visible text."""
    decoded_email = let(
        "mask",
        f"{find(all_descendants('holder'), IS_OBFUSCATED_EMAIL)}.masked",
        decode_obfuscated_email("mask"),
    )
    link = find(all_descendants("holder"), "n.tag = 'a' AND n.href IS NOT NULL")
    mailto_address = let(
        "href",
        f"{link}.href",
        f"if(href RLIKE '(?i)^mailto:', {trim('substr(href, 8)')}, NULL)",
    )
    fallback = f"coalesce({mailto_address}, {text('holder', ' ')})"
    return let(
        "holder",
        node,
        let("address", decoded_email, f"if(address != '', address, {fallback})"),
    )


def _bind_node(node: str, template: str) -> str:
    """Substitute `node` into a template that references it several times, evaluating it only once."""
    return (
        template.format(node)
        if node.isidentifier()
        else let("e", node, template.format("e"))
    )
