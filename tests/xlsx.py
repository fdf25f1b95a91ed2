"""Test helpers that build and parse xlsx workbooks independently of the library."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook_from_xml(
    sheets: dict[str, str], shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build a workbook from raw XML. Worksheet parts are numbered in reverse tab order."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets.items()))
    targets = [
        (f"t{number}", "worksheet", f"/xl/sheet{number}.xml")
        for number, _ in numbered_sheets
    ]
    targets += [
        ("s", "sharedStrings", "strings.xml"),
        ("f", "styles", "../xl/styles.xml"),
    ]
    tabs = "".join(
        f'<sheet name="{name}" r:id="t{number}"/>'
        for number, (name, _) in numbered_sheets
    )

    def render_relationships(entries) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(
            [("b", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for number, (_, rows) in numbered_sheets:
        parts[f"xl/sheet{number}.xml"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, xml in parts.items():
            zip_file.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*sheets: list) -> bytes:
    """Build a workbook from sheets given as rows of strings, numbers and None."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    xml = (
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
        for rows in sheets
    )
    return build_workbook_from_xml(
        {f"Tab {number}": rows for number, rows in enumerate(xml, start=1)}
    )


def parse_cells_with_regex(content: bytes) -> list[tuple]:
    """Parse a workbook's cells, returning an empty list if the file is not a valid zip.

    Only the simple XML layout used by the sample archive is supported.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
        parts = {name: zip_file.read(name).decode() for name in zip_file.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    time_format_ids = {
        "21",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*ss', parts["xl/styles.xml"]),
    }
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    tabs = re.findall(r'<sheet name="(.*?)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    all_cells = []
    for sheet_idx, (name, rel_id) in enumerate(tabs, start=1):
        raw_cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.DOTALL,
        )
        sheet_cells = []
        for col_letters, row_no, attributes, body in raw_cells:
            value = extract_text(body)
            cell_type = "text"
            style = re.search(r' s="(\d+)"', attributes)
            if 't="s"' in attributes:
                value = extract_text(shared_strings[int(value)])
            elif style and format_ids[int(style[1])] in time_format_ids:
                timestamp = datetime.min + timedelta(
                    days=float(value), microseconds=500
                )
                value = timestamp.time().isoformat("milliseconds")
                cell_type = "time"
            elif "inlineStr" not in attributes:
                value = value.removesuffix(".0")
                cell_type = "number"
            col_no = sum(
                26**power * (ord(letter) - 64)
                for power, letter in enumerate(col_letters[::-1])
            )
            sheet_cells.append((int(row_no), col_no, value, cell_type))
        all_cells += [
            (sheet_idx, html.unescape(name), *cell)
            for cell in sheet_cells or [(1, 1, None, "text")]
        ]
    return all_cells
