"""Helpers for reading the Office Open XML zip container used by XLSX and DOCX files."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

# Parts below this size are parsed in one pass in memory, which is much faster than incremental parsing.
_WHOLE_PART_BYTES = 64 * 1024


def open_package(content: bytes) -> zipfile.ZipFile:
    """Open a package whose parts are decompressed lazily. Raises if the content is not a zip archive."""
    return zipfile.ZipFile(io.BytesIO(content))


def stream_xml(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given tag. Each is cleared after use, so a part may be far larger than memory."""
    with package.open(part) as file:
        head = file.read(_WHOLE_PART_BYTES)
    is_small_part = len(head) < _WHOLE_PART_BYTES
    for element in (
        list(ElementTree.fromstring(head).iter(tag))
        if is_small_part
        else _iter_detached_elements(package, part, tag)
    ):
        yield element
        element.clear()


def _iter_detached_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield each matching element as it is parsed, detached from its parent so that cleared elements do not accumulate."""
    parents = [ElementTree.Element("")]
    with package.open(part) as file:
        for event, element in ElementTree.iterparse(file, ("start", "end")):
            if event == "start":
                parents.append(element)
            elif parents.pop().tag == tag:
                del parents[-1][:]
                yield element


def read_xml(package: zipfile.ZipFile, part: str) -> ElementTree.Element:
    """Parse a part and return its root element."""
    return ElementTree.fromstring(package.read(part))


def read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as id -> (type, target part name). An empty ``part`` refers to the package itself."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in package.namelist():
        return {}
    return {
        relationship.get("Id"): (
            relationship.get("Type").rpartition("/")[2],
            posixpath.normpath(
                posixpath.join("/", folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in read_xml(package, rels_path)
    }


def find_main_part(package: zipfile.ZipFile, default_part: str) -> str:
    """Return the name of the main workbook or document part, which is almost always ``default_part``."""
    if default_part in package.namelist():
        return default_part
    return dict(read_relationships(package, "").values())["officeDocument"]
