"""DOCX templates with ``{{ field }}`` placeholders.

A template is parsed once per task into literal text and field names, so rendering a document is just a
string join. Everything other than the placeholders is preserved, including formatting.
"""

import io
import re
import shutil
import zipfile
from collections.abc import Callable, Iterator, Mapping
from xml.dom import minidom
from xml.sax.saxutils import escape

from deedbook.sources.office import find_main_part, open_package, read_relationships

_PLACEHOLDER = re.compile(r"\{\{([^{}]*)\}\}")
_ILLEGAL_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Delimits field names in parsed text. NUL is illegal in XML, so it cannot collide with template content.
_PLACEHOLDER_DELIMITER = "\0"
_TEXT_PARTS = ("header", "footer", "footnotes", "endnotes")
_BREAKS = {"tab": "\t", "br": "\n", "cr": "\n"}


class Template:
    """A parsed template. The constructor raises if the content is not a readable DOCX file."""

    def __init__(self, content: bytes) -> None:
        self._xml: dict[str, tuple[list[str], Callable[[str], str]]] = {}
        self._paragraphs: dict[str, list[str]] = {}
        buffer = io.BytesIO()
        with open_package(content) as package, zipfile.ZipFile(
            buffer, "w"
        ) as static_package:
            body_part = find_main_part(package, "word/document.xml")
            part_types = {
                part: part_type
                for part_type, part in read_relationships(package, body_part).values()
                if part_type in _TEXT_PARTS
            }
            for part, part_type in ({body_part: "body"} | part_types).items():
                self._prepare(part, part_type, minidom.parseString(package.read(part)))
            for part in package.infolist():
                if part.filename not in self._xml:
                    with package.open(part) as src, static_package.open(
                        _make_zip_entry(part.filename, part.file_size), "w"
                    ) as dst:
                        shutil.copyfileobj(src, dst)
        self._fixed_parts = buffer.getvalue()

    def text(self, fields: Mapping[str, str], part_type: str = "body") -> str:
        """Render the paragraphs of the given part type as newline-separated plain text."""
        return _fill_placeholders(
            "\n".join(self._paragraphs.get(part_type, [])).split(
                _PLACEHOLDER_DELIMITER
            ),
            fields,
            str,
        )

    def docx(self, fields: Mapping[str, str]) -> bytes:
        """Render the DOCX file. Values are inserted literally, and unknown fields render as empty strings."""
        buffer = io.BytesIO(self._fixed_parts)
        with zipfile.ZipFile(buffer, "a") as package:
            for part, (segments, encode) in self._xml.items():
                package.writestr(
                    _make_zip_entry(part),
                    _fill_placeholders(segments, fields, encode),
                    compresslevel=1,
                )
        return buffer.getvalue()

    def _prepare(self, part: str, part_type: str, xml: minidom.Document) -> None:
        root = xml.documentElement
        if part_type == "body" and root.localName != "document":
            raise ValueError("the file is no Word document")
        paragraphs = root.getElementsByTagNameNS(root.namespaceURI, "p")
        self._paragraphs.setdefault(part_type, []).extend(
            _mark_placeholders(paragraph) for paragraph in paragraphs
        )
        self._xml[part] = (
            xml.toxml().split(_PLACEHOLDER_DELIMITER),
            _make_run_encoder(f"{root.prefix}:" if root.prefix else ""),
        )


def _iter_run_contents(element: minidom.Element) -> Iterator[minidom.Element]:
    """Yield a paragraph's text and break elements in document order, skipping nested paragraphs."""
    for child in element.childNodes:
        if element.localName == "r" and child.localName in ("t", *_BREAKS):
            yield child
        elif child.localName != "p":
            yield from _iter_run_contents(child)


def _mark_placeholders(paragraph: minidom.Element) -> str:
    """Delimit the paragraph's placeholders in place and return its text.

    Word splits text into runs arbitrarily, so a placeholder that spans runs is merged into the run where it starts.
    """
    nodes = list(_iter_run_contents(paragraph))
    texts = [
        _BREAKS.get(node.localName) or "".join(text.data for text in node.childNodes)
        for node in nodes
    ]
    characters = list("".join(texts))
    for match in _PLACEHOLDER.finditer("".join(texts)):
        characters[match.start() : match.end()] = [
            _PLACEHOLDER_DELIMITER + match[1].strip() + _PLACEHOLDER_DELIMITER
        ] + [""] * (len(match[0]) - 1)
    start = 0
    for node, text in zip(nodes, texts):
        marked_text = "".join(characters[start : start + len(text)])
        start += len(text)
        if marked_text != text and node.localName == "t":
            node.firstChild.replaceWholeText(marked_text)
            node.setAttribute("xml:space", "preserve")
        elif marked_text != text:
            node.parentNode.removeChild(node)
    return "".join(characters)


def _make_run_encoder(prefix: str) -> Callable[[str], str]:
    """Return a function that escapes a value for a text element. Word needs separate elements for tabs and line breaks."""
    open_tag = f'<{prefix}t xml:space="preserve">'
    replacements = {
        "\t": f"</{prefix}t><{prefix}tab/>{open_tag}",
        "\n": f"</{prefix}t><{prefix}br/>{open_tag}",
        "\r": "&#13;",
    }
    return lambda value: escape(_ILLEGAL_IN_XML.sub("\ufffd", value), replacements)


def _fill_placeholders(
    segments: list[str], fields: Mapping[str, str], encode: Callable[[str], str]
) -> str:
    rendered = list(segments)
    rendered[1::2] = [encode(fields.get(name, "")) for name in segments[1::2]]
    return "".join(rendered)


def _make_zip_entry(name: str, size: int = 0) -> zipfile.ZipInfo:
    """Create a zip entry with the fixed default timestamp, so task retries produce identical bytes."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, size
    return entry
