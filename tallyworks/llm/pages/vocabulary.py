"""Categories of HTML tags and of keywords commonly used in class names, ids and roles."""

import re

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags whose content is not page text and is skipped up to the closing tag.
OPAQUE_TAGS = "iframe noscript script select style svg template textarea title".split()
# Inline controls, whose labels are excluded from the surrounding text.
CONTROL_TAGS = frozenset("button label option".split())
# Document-level tags, whose attributes do not describe any specific page section.
DOCUMENT_TAGS = frozenset("html head body".split())

# Block-level tags, grouped by category.
TAG_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quote": "blockquote pre figure figcaption",
    "box": "div section center details hgroup address hr",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu footer aside dialog",
    "form": "form fieldset legend",
}

# Attribute keywords, grouped by the type of section they indicate.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "header head masthead top",
    "navigation": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager "
    "pagination skip toolbar topbar topnav",
    "margin": "aside bottom colophon complementary contentinfo copyright foot footer legal rail "
    "side sidebar widget",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising banner promo "
    "promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr login modal "
    "newsletter notice notification overlay paywall popup search signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "extras": "byline more popular recommended related share sharing social tags teaser trending",
}

FLAGS = ("text", *TAG_KINDS, *[f"{hint}_hint" for hint in HINT_WORDS])
FLAG_BITS = {name: 1 << index for index, name in enumerate(FLAGS)}
BLOCK_BITS = {
    tag: FLAG_BITS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}

_WORD_BITS = {
    word: FLAG_BITS[f"{hint}_hint"]
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def hint_bits(attr_values: str) -> int:
    """Return the hint bitmask for attribute values such as ``site-footer`` or ``commentList``."""
    return sum(
        {_WORD_BITS.get(word.lower(), 0) for word in _WORD_RE.findall(attr_values)}
    )
