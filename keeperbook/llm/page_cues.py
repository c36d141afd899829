"""Tags, names and phrases that distinguish article content from boilerplate in web pages."""

import re

from keeperbook.llm.html_blocks import ADVERT_NAMES, HEADINGS

PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)

# Words in a class, id or role that indicate article content.
ARTICLE_NAMES = frozenset(
    """article body caption content entry intro lead main para paragraph post quote story
    text""".split()
)

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert announcement banner bio breadcrumb breadcrumbs byline comment comments complementary
    consent contentinfo cookie cookies copyright crumbs cta decoration dialog disclaimer discussion
    disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    notification pager pagination paywall popup recommended related replies reply respond responses
    search share sharing side sidebar signup social subscribe tags teaser toolbar topbar trending
    widget""".split()
)
# Allow an optional position prefix and container suffix, as in "topadbox".
_BOILERPLATE_NAME = re.compile(
    r"(?:bottom|left|main|page|reader|right|site|top|user)?"
    rf"({'|'.join(sorted(_BOILERPLATE_NAMES))})"
    r"(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)

# Full headings of sections that follow an article, in English, German, French and Spanish.
_CLOSING_HEADING = re.compile(
    r"[\d\W]*+(?:(?:(?:no|one|readers?\W?|user|all) )?(?:comments?|repl(?:y|ies))"
    r"|(?<=\d )responses?|(?:leave|add|post) (?:a|your) (?:comment|reply)|join the discussion"
    r"|(?:related|more|popular|recommended) (?:articles|posts|stories)|you m(?:ay|ight) also like"
    r"|(?:leser)?kommentare?|ähnliche artikel|commentaires?|à lire aussi"
    r"|comentarios?|artículos relacionados)[\d\W]*+"
)
# Full-line advert labels, in the same languages.
_ADVERT_LABEL = re.compile(
    r"\W*+(?:advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad)\W*+"
)
_BOILERPLATE_PHRASE = re.compile(
    r"^(?:©|copyright\b|advertisement|sponsored|share (?:this|on)|posted (?:by|in)|read more)"
    r"|all rights reserved|(?:we|site) uses? cookies|subscribe to our|sign up for|leave a comment"
)
# Opening phrases of cookie notices and subscribe or share prompts.
_NOTICE = re.compile(
    r"(?:we|(?:this|our) (?:web)?site) uses? cookies|subscribe to our|share this"
)

_MAX_LABEL_LENGTH = 40
_MAX_BOILERPLATE_LENGTH = 300


def find_boilerplate_markers(tag: str, names: frozenset[str]) -> frozenset[str]:
    """Return the boilerplate markers found in an element's tag and names."""
    matches = filter(None, map(_BOILERPLATE_NAME.fullmatch, names))
    return frozenset(match[1] for match in matches) | ({tag} & _BOILERPLATE_TAGS)


def is_closing_heading(text: str) -> bool:
    """Return whether the text is a comments or related-content heading, such as "3 Comments"."""
    return (
        len(text) <= _MAX_LABEL_LENGTH
        and _CLOSING_HEADING.fullmatch(text.lower()) is not None
    )


def is_advert_label(text: str) -> bool:
    """Return whether the text consists only of an advert label."""
    return (
        len(text) <= _MAX_LABEL_LENGTH
        and _ADVERT_LABEL.fullmatch(text.lower()) is not None
    )


def is_notice(text: str) -> bool:
    """Return whether the text is short and starts like a cookie, subscribe or share notice."""
    return (
        len(text) <= _MAX_BOILERPLATE_LENGTH and _NOTICE.match(text.lower()) is not None
    )


def has_boilerplate_phrase(text: str) -> bool:
    """Return whether the text is short and contains a typical boilerplate phrase."""
    return (
        len(text) <= _MAX_BOILERPLATE_LENGTH
        and _BOILERPLATE_PHRASE.search(text.lower()) is not None
    )
