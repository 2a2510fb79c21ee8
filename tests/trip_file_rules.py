"""Row-at-a-time statement of the landing-file rules, used only to check the Spark jobs."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

PRODUCTION_HEADER = "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;DISTANCIA;PROPOSITO"
TEST_HEADER = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,PROPOSITO,DISTANCIA"
INT_RE = re.compile(r"^-?\d+$")


def int32(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def files(rows):
    by_file = defaultdict(list)
    for file_name, arrived, line_no, line in rows:
        by_file[file_name].append((line_no, line, arrived))
    return {f: sorted(v) for f, v in by_file.items()}


def bronze(rows):
    """Rows of the raw table loaded from ;-separated files."""
    out = []
    for lines in files(rows).values():
        for line_no, line, _ in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader([text], delimiter=";", quotechar='"'))
            fields = (fields + [None] * 7)[:7]
            fields = [None if f == "" else f for f in fields]
            fields[5] = int32(fields[5])
            out.append(tuple(fields))
    return out


def quarantine(rows):
    out = []
    for file_name, lines in files(rows).items():
        header = lines[0][1].removeprefix("﻿").removesuffix("\r") if lines[0][0] == 1 else None
        layout = {PRODUCTION_HEADER: ";", TEST_HEADER: ","}.get(header)
        for line_no, line, _ in lines:
            if line_no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            if layout is None:
                out.append((file_name, line_no, "bad_header") + (None,) * 7)
                continue
            fields = next(csv.reader([text], delimiter=layout, quotechar='"', doublequote=True))
            if len(fields) != 7:
                out.append((file_name, line_no, "field_count") + (None,) * 7)
                continue
            if layout == ",":
                fields[5], fields[6] = fields[6], fields[5]
            dist = fields[5]
            reason = "bad_distance" if dist != "" and int32(dist) is None else None
            vals = [None if f == "" else f for f in fields]
            vals[5] = int32(dist) if reason is None else None
            out.append((file_name, line_no, reason, *vals))
    return out
