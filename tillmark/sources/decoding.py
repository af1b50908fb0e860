"""Streaming record parsers for a single uploaded file. Spark handles all downstream processing.

Only one record is held in memory at a time, and workbook records store only their non-empty cells.
"""

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

_MAX_FIELD_LENGTH = 2**31 - 1

# The csv module ends a record at any carriage return. During parsing, a CR without a following LF is
# replaced with a surrogate, which cannot occur in valid UTF-8.
_BARE_CARRIAGE_RETURN = re.compile(r"\r(?!\n)")
_SURROGATE_PLACEHOLDER = "\ud800"

# Limits and control character escapes defined by the xlsx format.
_MAX_SHEET_ROWS = 1_048_576
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class UnreadableFileError(Exception):
    """Raised when an upload is corrupt or malformed. The message gives the reason."""


class Record(NamedTuple):
    """A header (`row_no` 0) or data record.

    Workbook records are sparse: `fields` holds the non-empty cells, `positions` their zero-based column
    indices, and `numeric` the column indices of numeric cells.
    """

    row_no: int
    fields: Sequence[str]
    positions: Sequence[int] | None = None
    numeric: Sequence[int] = ()

    @property
    def width(self) -> int:
        """The number of columns up to and including the last field."""
        return self.positions[-1] + 1 if self.positions else len(self.fields)

    def dense(self) -> list[str | None]:
        """Return one value per column, with None for missing cells."""
        cells = dict(zip(self.positions or range(self.width), self.fields, strict=True))
        return [cells.get(position) for position in range(self.width)]


def decode(file_name: str, data: bytes | None) -> Iterator[Record]:
    """Parse a file as CSV if its name ends in '.csv', and as an xlsx workbook otherwise.

    Malformed input raises only UnreadableFileError, possibly after some records have been yielded.
    """
    if data is None:
        raise UnreadableFileError("no content")
    return _decode_csv(data) if file_name.endswith(".csv") else _decode_workbook(data)


def _decode_csv(data: bytes) -> Iterator[Record]:
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    lines = io.TextIOWrapper(io.BytesIO(data), "utf-8-sig", newline="\n")
    if has_bare_cr := data.count(b"\r") > data.count(b"\r\n"):
        lines = (
            _BARE_CARRIAGE_RETURN.sub(_SURROGATE_PLACEHOLDER, line) for line in lines
        )
    num_columns = 0
    try:
        for row_no, fields in enumerate(filter(None, csv.reader(lines, strict=True))):
            if len(fields) > (num_columns := num_columns or len(fields)):
                raise UnreadableFileError(f"record {row_no} is longer than the header")
            yield Record(
                row_no,
                (
                    [field.replace(_SURROGATE_PLACEHOLDER, "\r") for field in fields]
                    if has_bare_cr
                    else fields
                ),
            )
    except UnicodeDecodeError as error:
        raise UnreadableFileError("invalid UTF-8") from error
    except csv.Error as error:
        is_truncated = "end of data" in str(error)
        raise UnreadableFileError(
            "unclosed quote" if is_truncated else "text after a closing quote"
        ) from error


def _decode_workbook(data: bytes) -> Iterator[Record]:
    """Yield the non-empty rows, then any empty rows above the last non-empty row."""
    row_seen = bytearray(1)
    # A corrupt workbook can raise almost any exception from the zip, zlib and XML modules.
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for record in _read_first_sheet(archive):
                row_seen.extend(bytes(max(record.row_no + 1 - len(row_seen), 0)))
                if row_seen[record.row_no]:
                    raise ValueError(f"row {record.row_no + 1} comes twice")
                row_seen[record.row_no] = True
                yield record
    except Exception as error:
        raise UnreadableFileError(f"broken workbook: {error!r}") from error
    yield from (
        Record(row_no, ()) for row_no in range(1, len(row_seen)) if not row_seen[row_no]
    )


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[Record]:
    """Yield the non-empty rows of the first worksheet."""
    workbook_path = (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in archive.namelist()
        else "xl/workbook.xml"
    )
    rels = _read_relationships(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    [rel_id] = [value for name, value in sheet.attrib.items() if name.endswith("}id")]
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _text(item) for item in _iter_elements(archive, rels["sharedStrings"], "si")
        ]

    row_no = 0
    for row in _iter_elements(archive, rels[rel_id], "row"):
        row_no, position, cells = int(row.get("r", row_no + 1)), -1, {}
        if not 1 <= row_no <= _MAX_SHEET_ROWS:
            raise ValueError(f"no sheet has a row {row_no}")
        for cell in row:
            position = (
                _position(cell.attrib["r"]) if "r" in cell.attrib else position + 1
            )
            if value := _get_cell_text(cell, shared_strings):
                cells[position] = value, cell.get("t", "n") == "n"
        if positions := sorted(cells):
            numeric_positions = [
                position for position in positions if cells[position][1]
            ]
            yield Record(
                row_no - 1,
                [cells[position][0] for position in positions],
                positions,
                numeric_positions,
            )


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's elements matching `local_name`. Each element is cleared when the iterator advances."""
    for _, element in ElementTree.iterparse(archive.open(part_path)):
        if _get_local_name(element) == local_name:
            yield element
            element.clear()


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _position(address: str) -> int:
    letters = _CELL_ADDRESS.fullmatch(address)[1]
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**exponent
            for exponent, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    """Return a cell's stored value, which for a formula is its cached result."""
    children = {_get_local_name(child): child for child in cell}
    if "is" in children:
        return _text(children["is"])
    value = children["v"].text if "v" in children else None
    if value and cell.get("t") == "s":
        return shared_strings[int(value)]
    if value and cell.get("t") == "b":
        return "FALSE" if value in ("0", "false") else "TRUE"
    return value


def _text(element: ElementTree.Element) -> str:
    """Extract the full text of a plain or rich text string, excluding phonetic guides."""
    runs = [element, *(run for run in element if _get_local_name(run) == "r")]
    text = "".join(
        child.text or ""
        for run in runs
        for child in run
        if _get_local_name(child) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
