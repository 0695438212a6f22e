"""Slow, DOM-based reference parser for advert fields, used to validate the regex extraction."""

import re
from html.parser import HTMLParser

from vacancylens.functions.text import WHITE_SPACE

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
BLOCK_TAGS = {
    "p",
    "div",
    "ul",
    "ol",
    "li",
    "table",
    "h1",
    "h2",
    "h3",
    "section",
    "footer",
    "hr",
}
# Maps a start tag to (open elements it implicitly closes, ancestors at which the search for them stops).
IMPLIED_END_TAGS = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "body": ({"head"}, set()),
}


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.children = []

    def text(self, skip=()):
        if self.name in ("script", "style", *skip):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text(skip)
            for child in self.children
        )

    def sibling_text(self, name):
        next_siblings = self.parent.children[self.parent.children.index(self) + 1 :]
        return next(
            (
                node.text()
                for node in next_siblings
                if isinstance(node, Element) and node.name == name
            ),
            None,
        )


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element("")
        self.elements = []
        self.feed(re.sub("\r\n?", "\n", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end({"p"}, {"td", "th"})
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        element = Element(tag, attrs, self.current)
        self.current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self._end({tag}, set())

    def handle_data(self, data):
        self.current.children.append(data)

    def _end(self, tags, boundary_tags):
        node = self.current
        while node and node.name not in tags | boundary_tags:
            node = node.parent
        if node and node.name in tags:
            self.current = node.parent

    def first(self, name, after=None, test=lambda element: True):
        start = self.elements.index(after) + 1 if after else 0
        return next(
            (
                element
                for element in self.elements[start:]
                if element.name == name and test(element)
            ),
            None,
        )

    def label(self, name, text):
        return self.first(name, test=lambda element: element.text() == text)

    def text_of_first(self, name, after=None):
        element = self.first(name, after)
        return element.text() if element else ""

    def cell(self, name, text):
        label = self.label(name, text)
        return label and label.sibling_text("td") or ""

    def cells(self):
        cells = [element for element in self.elements if element.name in ("td", "th")]
        return [(cell.name, cell.text(), cell.sibling_text("td")) for cell in cells]

    def role_box(self, label):
        box = label and self.first(
            "div",
            label,
            lambda div: div.attributes.get("class") == "j-form-input ie-11-width",
        )
        input_element = box and self.first("input", box)
        return input_element and input_element.attributes.get("value")

    def role(self):
        paragraph_label, bold_label = (
            self.label(name, "Type / Role:") for name in "pb"
        )
        sibling_text = paragraph_label and (
            paragraph_label.sibling_text("p") or ""
        ).replace("\n", "")
        link_text = paragraph_label and self.text_of_first("a", paragraph_label)
        return (
            sibling_text
            or link_text
            or self.role_box(bold_label)
            or self.role_box(paragraph_label)
            or ""
        )

    def fields(self):
        dates = [
            strip_ordinal_suffixes(self.cell(*label))
            for label in (("td", "Placed on:"), ("th", "Placed On:"))
        ]
        date_text = dates[0] or dates[1]
        year_match = re.search(
            r"\A[0-9]{4}" if "-" in date_text else r"[0-9]{4}\Z", date_text
        )
        text_fields = {
            "job_title": normalise_stored_text(self.text_of_first("h1")),
            "date_text": date_text,
            "salary_text": self.cell("th", "Salary:"),
            "job_role": normalise_stored_text(self.role()),
            "organisation": normalise_stored_text(
                self.text_of_first("h3").partition("-")[0]
            ),
            "job_location": normalise_stored_text(
                self.cell("td", "Location:") or self.cell("th", "Location:")
            ).strip(WHITE_SPACE),
        }
        return {
            "job_year": year_match and int(year_match[0]),
            **{name: text or None for name, text in text_fields.items()},
        }


def normalise_stored_text(text):
    return "".join(text.split("\n")).lower()


def strip_ordinal_suffixes(text):
    return re.sub("(?<=1)st|(?<=2)nd|(?<=3)rd", "", text.replace("th", ""))


def is_advert(filename):
    return bool(re.match(r"\w{3}\d{3}", filename))
