"""Build small XLSX and DOCX test files, and parse XLSX, DOCX and PDF independently of the library's readers."""

import io
import re
import zipfile
import zlib
from html import unescape
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
WORD_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
RELATIONSHIP_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawXml(str):
    """XML markup that is inserted verbatim, without escaping."""


def build_package(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def with_huge_part(content, name):
    """Return the package with an extra part that decompresses to 300 MiB."""
    buffer = io.BytesIO(content)
    with zipfile.ZipFile(
        buffer, "a", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive, archive.open(name, "w") as part:
        for _ in range(300):
            part.write(bytes(1 << 20))
    return buffer.getvalue()


def links(*targets):
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIP_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}">{relationships}</Relationships>'


def xlsx(sheets, shared_strings=()):
    """Build a workbook from a mapping of sheet name to rows, given as strings and numbers or as raw XML."""
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    sheet_paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {
        "_rels/.rels": links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIP_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": links(
            *(("worksheet", p) for p in sheet_paths),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    for path, rows in zip(sheet_paths, sheets.values()):
        markup = (
            rows
            if isinstance(rows, RawXml)
            else "".join(_build_row_xml(n, row) for n, row in enumerate(rows, 1))
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SHEET_NS}"><sheetData>{markup}</sheetData></worksheet>'
        )
    return build_package(parts)


def _build_row_xml(row_number, values):
    cells = [
        (
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{column}{row_number}"><v>{value}</v></c>'
        )
        for column, value in zip("ABC", values)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def read_xlsx(content):
    """Return {sheet name: {(row, column letters): text}} for non-empty cells, or None if the file is not XLSX."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        sheet_refs = re.findall(
            r'<sheet name="([^"]*)"[^>]* r:id="([^"]*)"', parts["xl/workbook.xml"]
        )
    except (zipfile.BadZipFile, KeyError):
        return None

    def extract_text(markup):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", markup)))

    targets = dict(
        re.findall(
            r'Id="([^"]*)"[^>]* Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    sheets = {}
    for name, rel_id in sheet_refs:
        cells = sheets[unescape(name)] = {}
        pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        for column, row, cell_type, markup in re.findall(
            pattern, parts[f"xl/{targets[rel_id]}"], re.DOTALL
        ):
            text = (
                extract_text(markup)
                if cell_type == "inlineStr"
                else unescape(re.search(r"<v>([^<]*)</v>", markup)[1])
            )
            if cell_type == "s":
                text = shared_strings[int(text)]
            elif not cell_type:
                text = (
                    f"{float(text):.0f}" if float(text) % 1 == 0 else str(float(text))
                )
            if text:
                cells[int(row), column] = text
    return sheets


def docx(*paragraphs, header="", footer=""):
    """Build a DOCX file. Each paragraph is a string, a list of text runs, or raw XML."""

    def to_xml(paragraph):
        if isinstance(paragraph, RawXml):
            return paragraph
        runs = [paragraph] if isinstance(paragraph, str) else paragraph
        return f"<w:p>{''.join(f'<w:r><w:t>{escape(run)}</w:t></w:r>' for run in runs)}</w:p>"

    body = "".join(map(to_xml, paragraphs))
    return build_package(
        {
            "_rels/.rels": links(("officeDocument", "word/document.xml")),
            "word/_rels/document.xml.rels": links(
                ("header", "header1.xml"), ("footer", "footer1.xml")
            ),
            "word/document.xml": f'<w:document xmlns:w="{WORD_NS}"><w:body>{body}</w:body></w:document>',
            "word/header1.xml": f'<w:hdr xmlns:w="{WORD_NS}">{to_xml(header)}</w:hdr>',
            "word/footer1.xml": f'<w:ftr xmlns:w="{WORD_NS}">{to_xml(footer)}</w:ftr>',
        }
    )


def read_docx(content, part="word/document.xml"):
    """Return a part's paragraphs joined by newlines, or None if the file is not DOCX."""
    try:
        root = ElementTree.fromstring(zipfile.ZipFile(io.BytesIO(content)).read(part))
    except (zipfile.BadZipFile, KeyError):
        return None
    whitespace = {f"{{{WORD_NS}}}tab": "\t", f"{{{WORD_NS}}}br": "\n"}
    return "\n".join(
        "".join(
            whitespace.get(node.tag) or node.text or ""
            for run in paragraph.iter(f"{{{WORD_NS}}}r")
            for node in run
        )
        for paragraph in root.iter(f"{{{WORD_NS}}}p")
    )


def read_pdf(content):
    """Extract each page's text lines using the cross-reference table and each font's ToUnicode map."""
    xref_table = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", content)[1]) :]
    objects = {}
    for object_id, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n \n", xref_table), 1
    ):
        objects[object_id] = re.match(
            rb"%d 0 obj\n(.*?)\nendobj\n" % object_id, content[int(offset) :], re.DOTALL
        )[1]

    def read_stream(parent_id, key):
        stream_obj = objects[
            int(re.search(key + rb" (\d+) 0 R", objects[int(parent_id)])[1])
        ]
        length, data = re.fullmatch(
            rb"<<.*?/Length (\d+) >>\nstream\n(.*)\nendstream", stream_obj, re.DOTALL
        ).groups()
        assert int(length) == len(data)
        return zlib.decompress(data).decode()

    glyphs = {
        (font.decode(), int(code, 16)): bytes.fromhex(text).decode("utf-16-be")
        for font, object_id in re.findall(rb"/(F\d+) (\d+) 0 R", objects[2])
        for code, text in re.findall(
            r"^<(\w+)> <(\w+)>$", read_stream(object_id, b"/ToUnicode"), re.MULTILINE
        )
    }
    return [
        [
            "".join(
                glyphs[font, code]
                for font, codes in re.findall(r"/(F\d+) \d+ Tf <(\w+)> Tj", line)
                for code in bytes.fromhex(codes)
            )
            for line in read_stream(page, b"/Contents").split("T*")[1:]
        ]
        for page in re.findall(
            rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", objects[2])[1]
        )
    ]
