"""Text-only PDF output for rendered documents: A4 pages of monospaced text, each with the header and footer.

The text is complete and searchable, but styles, table borders and images are not reproduced, and the font is
referenced rather than embedded. For full fidelity, convert the saved DOCX files with a word processor.
"""

import textwrap
import zlib
from itertools import groupby
from operator import itemgetter

_PAGE_WIDTH, _PAGE_HEIGHT, _MARGIN = 595, 842, 56
_FONT = "CourierNewPSMT"
_FONT_SIZE = 10
_LINE_HEIGHT = 13
_GLYPH_WIDTH = 600
_CHARS_PER_LINE = (_PAGE_WIDTH - 2 * _MARGIN) * 1000 // (_FONT_SIZE * _GLYPH_WIDTH)
_LINES_PER_PAGE = (_PAGE_HEIGHT - 2 * _MARGIN) // _LINE_HEIGHT

# Simple PDF fonts use single-byte codes, and a bfchar section of a ToUnicode CMap allows at most 100 entries.
_GLYPHS_PER_FONT = 100


def render_text_pdf(body: str, header: str = "", footer: str = "") -> bytes:
    """Render text as a PDF. Pages grow beyond A4 if the header and footer would leave less than half a page for the body."""
    pages = _paginate(body, header, footer)
    height = _PAGE_HEIGHT + (len(pages[0]) - _LINES_PER_PAGE) * _LINE_HEIGHT
    charset = sorted(
        {character for page in pages for line in page for character in line}
    )
    glyph_codes = {
        character: divmod(index, _GLYPHS_PER_FONT)
        for index, character in enumerate(charset)
    }
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b""]

    def add_object(content: bytes | str) -> str:
        objects.append(content.encode() if isinstance(content, str) else content)
        return f"{len(objects)} 0 R"

    fonts = []
    for start in range(0, len(charset), _GLYPHS_PER_FONT):
        glyphs = charset[start : start + _GLYPHS_PER_FONT]
        fonts.append(
            f"/F{len(fonts)} {add_object(_build_font(glyphs, add_object(_build_stream_object(_build_unicode_map(glyphs)))))}"
        )
    content_refs = (
        add_object(_build_stream_object(_draw_page(page, height, glyph_codes)))
        for page in pages
    )
    page_refs = [
        add_object(f"<< /Type /Page /Parent 2 0 R /Contents {content_ref} >>")
        for content_ref in content_refs
    ]
    objects[1] = (
        f"<< /Type /Pages /Kids [{' '.join(page_refs)}] /Count {len(page_refs)} /MediaBox [0 0 {_PAGE_WIDTH} {height}] "
        f"/Resources << /Font << {' '.join(fonts)} >> >> >>"
    ).encode()
    return _assemble_pdf(objects)


def _paginate(body: str, header: str, footer: str) -> list[list[str]]:
    def wrap_lines(text: str) -> list[str]:
        return [
            line
            for paragraph in text.split("\n")
            for line in textwrap.wrap(paragraph, _CHARS_PER_LINE) or [""]
        ]

    header_lines, footer_lines, body_lines = (
        [*wrap_lines(header), ""],
        ["", *wrap_lines(footer)],
        wrap_lines(body),
    )
    page_capacity = max(
        _LINES_PER_PAGE - len(header_lines) - len(footer_lines), _LINES_PER_PAGE // 2
    )
    body_lines += [""] * (-len(body_lines) % page_capacity)
    return [
        header_lines + body_lines[start : start + page_capacity] + footer_lines
        for start in range(0, len(body_lines), page_capacity)
    ]


def _draw_page(
    page: list[str], height: int, glyph_codes: dict[str, tuple[int, int]]
) -> str:
    commands = [f"BT {_LINE_HEIGHT} TL {_MARGIN} {height - _MARGIN} Td"]
    for line in page:
        commands.append("T*")
        for font, glyphs in groupby(map(glyph_codes.get, line), itemgetter(0)):
            commands.append(
                f"/F{font} {_FONT_SIZE} Tf <{bytes(code for _, code in glyphs).hex()}> Tj"
            )
    return "\n".join([*commands, "ET"])


def _build_font(glyphs: list[str], unicode_map_ref: str) -> str:
    glyph_names = " ".join(
        f"/uni{ord(glyph):04X}" if ord(glyph) <= 0xFFFF else f"/u{ord(glyph):X}"
        for glyph in glyphs
    )
    return (
        f"<< /Type /Font /Subtype /TrueType /BaseFont /{_FONT} /FirstChar 0 /LastChar {len(glyphs) - 1} "
        f"/Widths [{f'{_GLYPH_WIDTH} ' * len(glyphs)}] /ToUnicode {unicode_map_ref} "
        f"/Encoding << /Type /Encoding /BaseEncoding /WinAnsiEncoding /Differences [0 {glyph_names}] >> "
        f"/FontDescriptor << /Type /FontDescriptor /FontName /{_FONT} /Flags 33 /FontBBox [-122 -680 623 1021] "
        "/ItalicAngle 0 /Ascent 833 /Descent -300 /CapHeight 571 /StemV 42 >> >>"
    )


def _build_unicode_map(glyphs: list[str]) -> str:
    mappings = "\n".join(
        f"<{code:02X}> <{glyph.encode('utf-16-be').hex()}>"
        for code, glyph in enumerate(glyphs)
    )
    return (
        "/CIDInit /ProcSet findresource begin 12 dict begin begincmap /CMapName /Text def /CMapType 2 def\n"
        f"1 begincodespacerange <00> <FF> endcodespacerange\n{len(glyphs)} beginbfchar\n{mappings}\nendbfchar\n"
        "endcmap CMapName currentdict /CMap defineresource pop end end"
    )


def _build_stream_object(text: str) -> bytes:
    compressed = zlib.compress(text.encode())
    return b"<< /Filter /FlateDecode /Length %d >>\nstream\n%b\nendstream" % (
        len(compressed),
        compressed,
    )


def _assemble_pdf(objects: list[bytes]) -> bytes:
    buffer = bytearray(b"%PDF-1.4\n")
    xref_entries = [b"0000000000 65535 f \n"]
    for object_number, content in enumerate(objects, 1):
        xref_entries.append(b"%010d 00000 n \n" % len(buffer))
        buffer += b"%d 0 obj\n%b\nendobj\n" % (object_number, content)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(xref_entries),
        len(buffer),
    )
    return bytes(
        buffer + b"xref\n0 %d\n" % len(xref_entries) + b"".join(xref_entries) + trailer
    )
