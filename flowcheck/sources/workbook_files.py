"""Spreadsheet workbook files (.xlsx) as one table of their non-empty cells.

A workbook is a zip archive of XML parts. Each file is read once, inside a Spark task, sheet by
sheet and cell by cell; rows leave the task in batches, so a large sheet is never held whole.
Cell text is kept exactly, line breaks and control characters included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

CELL_SCHEMA = "sheet string, row int, col int, value string, error string"
BATCH = 5000  # cells that leave a task together


def workbook_cells_of(content: bytes, sheets: tuple[str, ...] | None = None) -> Iterator[tuple[str | None, int | None, int | None, str | None, str | None]]:
    """(sheet, row, column, text, error) of every non-empty cell; rows and columns count from 1.

    With ``sheets``, only these are read. A file that cannot be read, or a wanted sheet that is not
    there, gives one entry with nothing but the error (and the sheet's name).
    """
    import io
    import posixpath
    import re
    import zipfile
    from xml.etree import ElementTree

    def local(name: str) -> str:
        return name.rpartition("}")[2]

    def plain(text: str) -> str:
        """Characters that XML cannot hold are written as _xHHHH_."""
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)

    def text_of(item: ElementTree.Element) -> str:
        """Text of a string item: its own, or that of its formatted runs, without reading aids."""
        parts = [item, *(run for run in item if local(run.tag) == "r")]
        return "".join(plain(t.text or "") for part in parts for t in part if local(t.tag) == "t")

    def place(reference: str | None, row: int, col: int) -> tuple[int, int]:
        """Row and column of a reference such as B7; without one, the next cell of the row."""
        found = re.fullmatch("([A-Z]+)([0-9]+)", reference or "")
        if not found:
            return row, col + 1
        number = 0
        for letter in found[1]:
            number = number * 26 + ord(letter) - 64
        return int(found[2]), number

    def cells(part, shared: list[str]) -> Iterator[tuple[int, int, str]]:
        row = col = 0
        for event, node in ElementTree.iterparse(part, ("start", "end")):
            name = local(node.tag)
            if name == "row" and event == "start":
                row, col = int(node.get("r") or row + 1), 0
            elif name == "row":
                node.clear()
            elif name == "c" and event == "end":
                row, col = place(node.get("r"), row, col)
                inner = {local(child.tag): child for child in node}
                if node.get("t") == "inlineStr":
                    value = text_of(inner["is"]) if "is" in inner else ""
                else:
                    value = (inner["v"].text or "") if "v" in inner else ""
                    value = shared[int(value)] if node.get("t") == "s" and value else plain(value)
                if value:
                    yield row, col, value

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            links = {link.get("Id"): link.get("Target") for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
            shared = []
            if "xl/sharedStrings.xml" in book.namelist():
                shared = [text_of(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
            parts = {}
            for node in ElementTree.fromstring(book.read("xl/workbook.xml")).iter():
                if local(node.tag) == "sheet":
                    link = next(value for key, value in node.attrib.items() if key.endswith("}id"))
                    parts[node.get("name")] = posixpath.join("/xl", links[link])[1:]
            for sheet in parts if sheets is None else sheets:
                if sheet not in parts:
                    yield sheet, None, None, None, "the workbook has no such sheet"
                    continue
                with book.open(parts[sheet]) as part:
                    for row, col, value in cells(part, shared):
                        yield sheet, row, col, value, None
    except Exception as error:  # whatever is wrong with one file must not stop the others
        yield None, None, None, None, f"not a readable workbook: {type(error).__name__}: {error}"


def read_workbooks(files: DataFrame, key: str = "path", sheets: tuple[str, ...] | None = None) -> DataFrame:
    """Return ``key`` with sheet, row, col, value and error, for a table of files with their ``content``.

    Such a table comes from ``spark.read.format("binaryFile").load(folder)``. Rows with an error
    name a file that cannot be read, or a wanted sheet that is missing. An unreadable file may have
    cells before its error row; ``sound_cells`` leaves these out.
    """
    columns = [part.split()[0] for part in CELL_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch[key], batch["content"]):
                rows = []
                for cell in workbook_cells_of(bytes(content) if content is not None else b"", sheets):
                    rows.append((name, *cell))
                    if len(rows) == BATCH:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[key, *columns]).astype({"row": "Int32", "col": "Int32"})

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, "content").mapInPandas(read, f"`{key}` {kind}, {CELL_SCHEMA}")


def sound_cells(read: DataFrame, key: str = "path") -> DataFrame:
    """The cells of the files that could be read to their end."""
    broken = read.where("error IS NOT NULL AND sheet IS NULL").select(key)
    return read.where("error IS NULL").join(broken, key, "left_anti").drop("error")
