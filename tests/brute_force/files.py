"""Brute-force reference for file ingestion, modeling the data directory as an in-memory dictionary."""

import hashlib
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from itertools import product

from tests.brute_force.text import (
    OFFICES,
    SPACES,
    normalize_code,
    integer,
    compute_summary_metrics,
    votes,
)
from tests.helpers import read_table_rows

NAME_HEADERS = ["NM_CANDIDATO", "NM_URNA_CANDIDATO"]
VOTE_HEADERS = ["QT_VOTOS", "QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS"]
OUTCOME_HEADERS = ["DS_SIT_TOT_TURNO", "DS_SITUACAO_CANDIDATO_TOT"]
LABEL_COLUMNS = {"party": ("partido", "parties"), "candidate": ("nome", "names")}


def records(content: bytes) -> list[list[str]]:
    parsed_records, record = [], []
    for quoted, unquoted, delimiter in re.findall(
        r'("(?:[^"]|"")*")?([^;\r\n]*)(;|\r\n?|\n)', content.decode("latin-1") + "\n"
    ):
        if record or quoted or unquoted or delimiter == ";":
            record.append(quoted[1:-1].replace('""', '"') + unquoted)
        if record and delimiter != ";":
            parsed_records.append(record)
            record = []
    return parsed_records


def header(content: bytes) -> list[str]:
    columns = next(iter(records(content)), [])
    return [
        normalize_code(
            unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()
        )
        for name in columns
    ]


def classify_file(path: str) -> set[tuple[str, int]]:
    name = path.split("/")[-1]
    patterns = [
        ("votacao", "votacao_candidato_munzona_{}_"),
        ("candidatos", "consulta_cand_{}_"),
        ("candidatos", "candidatos-{}.csv"),
    ]
    return {
        (kind, year)
        for kind, pattern in patterns
        for year in range(1990, 2040)
        if pattern.format(year) in name
    }


def _rows(content: bytes, kind: str, year: int, path: str) -> list[dict]:
    """Parse rows for all offices, or return an empty list if the file does not match ``kind`` and ``year``."""
    if (kind, year) not in classify_file(path):
        return []
    columns = header(content)
    is_vote_file = kind == "votacao"
    rows = []
    for record in (
        record for record in records(content)[1:] if len(record) <= len(columns)
    ):
        values = dict(zip(columns, record + [""] * len(columns)))
        uf, office, turno, name, party, count, outcome = (
            next((values[alias] for alias in aliases if alias in values), "")
            for aliases in (
                ["SG_UF"],
                ["DS_CARGO"],
                ["NR_TURNO"],
                NAME_HEADERS,
                ["SG_PARTIDO"],
                VOTE_HEADERS,
                OUTCOME_HEADERS,
            )
        )
        rows.append(
            {
                "ano": year,
                "uf": uf,
                "cargo": normalize_code(office) if is_vote_file else office,
                "turno": integer(turno, 32),
                "nome": name,
                "partido": party,
                "votos": votes(count) if is_vote_file else 0,
                "tipo_resultado": outcome if is_vote_file else "",
            }
        )
    return rows


def staged_rows(path: str, content: bytes) -> list[dict]:
    rows = (
        row
        for kind, year in classify_file(path)
        for row in _rows(content, kind, year, path)
    )
    return [
        row
        for row in rows
        if row["cargo"] in OFFICES and row["ano"] in range(2002, 2027, 4)
    ]


def _folder(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for row in read_table_rows(data_dir, "data_files")
    }


def _is_archive(path: str) -> bool:
    return path.endswith(".zip") and "/" not in path


def _members(path: str, content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except zipfile.BadZipFile:
        return None
    return members if _is_archive(path) else None


def _sanitize_member_path(name: str) -> str:
    return re.sub(r"(^|(?<=/))\.{0,2}/", "", name)


def _read_unpacked_files(data_dir: str) -> dict[str, tuple[str | None, bytes]]:
    files = _folder(data_dir)
    result = {path: (None, content) for path, content in files.items()}
    for path in sorted(files):
        members = _members(path, files[path]) or {}
        if members.keys() - files.keys():
            result |= {
                _sanitize_member_path(name): (path, content)
                for name, content in members.items()
            }
    return result


def unpack_archives(data_dir: str) -> list[dict]:
    return [
        {
            "file_path": path,
            "from_archive": archive,
            "size_bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
        }
        for path, (archive, content) in _read_unpacked_files(data_dir).items()
    ]


def archive_status(data_dir: str) -> list[dict]:
    files, rows = _folder(data_dir), []
    for path in filter(_is_archive, files):
        stats = ["corrupt", None, None, None]
        if zipfile.is_zipfile(io.BytesIO(files[path])):
            entries = [
                entry
                for entry in zipfile.ZipFile(io.BytesIO(files[path])).infolist()
                if not entry.is_dir()
            ]
            missing = sum(entry.filename not in files for entry in entries)
            stats = [
                "pending" if missing else "unpacked",
                len(entries),
                missing,
                sum(entry.file_size for entry in entries),
            ]
        rows.append(
            dict(
                zip(
                    [
                        "archive_path",
                        "status",
                        "members",
                        "missing_members",
                        "member_bytes",
                    ],
                    [path, *stats],
                )
            )
        )
    return rows


def list_archive_members(data_dir: str) -> list[dict]:
    return [
        {"archive_path": path, "file_path": entry.filename, "kind": kind, "ano": year}
        | {"size_bytes": entry.file_size, "imported": year in range(2002, 2027, 4)}
        for path, content in _folder(data_dir).items()
        if _is_archive(path) and zipfile.is_zipfile(io.BytesIO(content))
        for entry in zipfile.ZipFile(io.BytesIO(content)).infolist()
        if not entry.is_dir()
        for kind, year in classify_file(entry.filename) or [("other", None)]
    ]


def import_election_years(data_dir: str) -> list[dict]:
    return [
        row
        for path, (_, content) in _read_unpacked_files(data_dir).items()
        for row in staged_rows(path, content)
    ]


def import_run_report(data_dir: str) -> list[dict]:
    staged = import_election_years(data_dir)
    report = []
    known_labels = {
        kind: {
            row[f"{kind}_label"] for row in read_table_rows(data_dir, f"{kind}_labels")
        }
        for kind in LABEL_COLUMNS
    }
    for year in range(2002, 2027, 4):
        vote_records = [
            row
            for path, (_, data) in _read_unpacked_files(data_dir).items()
            for row in _rows(data, "votacao", year, path)
        ]
        vote_rows = sum(row["cargo"] in OFFICES for row in vote_records)
        total_rows = sum(row["ano"] == year for row in staged)
        row = {
            "ano": year,
            "status": "imported" if total_rows else "skipped",
            "combined_rows": total_rows,
        }
        row |= {"vote_rows": vote_rows, "candidate_rows": total_rows - vote_rows}
        row["nonzero_vote_rows"] = sum(record["votos"] > 0 for record in vote_records)
        for kind, (column, metric) in LABEL_COLUMNS.items():
            labels = {record[column] for record in staged if record["ano"] == year}
            row |= {
                metric: len(labels),
                f"new_{metric}": len(labels - known_labels[kind]),
            }
            known_labels[kind] |= labels
        report.append(row)
    return report


def import_warning_log(data_dir: str) -> list[dict]:
    files, warnings = _read_unpacked_files(data_dir), []
    for year, kind in product(range(2002, 2027, 4), ["votacao", "candidatos"]):
        matching_files = {
            path: file
            for path, file in files.items()
            if (kind, year) in classify_file(path)
        }
        warnings += [] if matching_files else [(year, kind, None, None, "no_files", 0)]
        for path, (archive, content) in matching_files.items():
            rows, columns = _rows(content, kind, year, path), header(content)
            issues = {
                "unreadable": not columns,
                "empty": not rows,
                "no_office_column": "DS_CARGO" not in columns,
            }
            if not any(row["cargo"] in OFFICES for row in rows):
                warnings.append(
                    (
                        year,
                        kind,
                        path,
                        archive,
                        next(filter(issues.get, issues), "no_kept_office"),
                        len(rows),
                    )
                )
    return [
        dict(
            zip(["ano", "kind", "file_path", "from_archive", "warning", "records"], row)
        )
        for row in warnings
    ]


def live_summary_view(data_dir: str) -> list[dict]:
    tables = {row["table_name"] for row in read_table_rows(data_dir, "staging_rows")}
    return _summary(
        data_dir,
        [
            row
            for row in import_election_years(data_dir)
            if f"staging_raw_{row['ano']}" in tables
        ],
    )


def import_and_summarize(data_dir: str) -> list[dict]:
    return _summary(data_dir, import_election_years(data_dir))


def _summary(data_dir: str, imported: list[dict]) -> list[dict]:
    results_by_name = defaultdict(list)
    imported_years = {row["ano"] for row in imported}
    for row in imported:
        results_by_name[row["nome"].strip(SPACES)].append((row["ano"], row["votos"]))
    for row in read_table_rows(data_dir, "staging_rows"):
        year_match = re.fullmatch("staging_raw_([0-9]{4})", row["table_name"])
        if year_match and int(year_match[1]) not in imported_years:
            result = (
                integer(row["ano"], 32) or int(year_match[1]),
                integer(row["votos"], 64) or 0,
            )
            results_by_name[(row["nome"] or "").strip(SPACES)].append(result)
    return [
        {"candidate_label": name, **compute_summary_metrics(results)}
        for name, results in results_by_name.items()
        if name
    ]


def stream_import_files(data_dir: str) -> list[dict]:
    latest_by_path = {}
    for file in sorted(
        read_table_rows(data_dir, "data_files"),
        key=lambda file: (file["modified_at"], file["file_path"]),
    ):
        members = _members(file["file_path"], file["content"])
        for path, content in (
            {file["file_path"]: file["content"]} if members is None else members
        ).items():
            latest_by_path[_sanitize_member_path(path)] = (file["file_path"], content)
    votes_by_file = defaultdict(list)
    for path, (source_path, content) in latest_by_path.items():
        for row in staged_rows(path, content):
            votes_by_file[path, row["ano"], source_path].append(row["votos"])
    return [
        {
            "file_path": path,
            "ano": year,
            "delivered_by": source_path,
            "staged_rows": len(counts),
            "votes": sum(counts),
        }
        for (path, year, source_path), counts in votes_by_file.items()
    ]


def resolve_file_layouts(data_dir: str) -> list[dict]:
    rows = []
    for path, content in _folder(data_dir).items():
        if classify_file(path) and (columns := header(content)):
            is_vote_file = any(kind == "votacao" for kind, _ in classify_file(path))
            rows.append(
                {
                    "file_path": path,
                    "header_fields": len(columns),
                    "name_column": next(
                        (name for name in NAME_HEADERS if name in columns), None
                    ),
                    "votes_column": next(
                        (
                            name
                            for name in VOTE_HEADERS
                            if is_vote_file and name in columns
                        ),
                        None,
                    ),
                    "outcome_column": next(
                        (
                            name
                            for name in OUTCOME_HEADERS
                            if is_vote_file and name in columns
                        ),
                        None,
                    ),
                    "missing_columns": ",".join(
                        sorted(
                            {"DS_CARGO", "NR_TURNO", "SG_PARTIDO", "SG_UF"}
                            - set(columns)
                        )
                    ),
                }
            )
    return rows


def malformed_records(data_dir: str) -> list[dict]:
    records_by_path = {
        path: records(content)
        for path, content in _folder(data_dir).items()
        if classify_file(path)
    }
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "header_fields": len(file_records[0]),
            "found_fields": len(record),
            "action": "dropped" if len(record) > len(file_records[0]) else "padded",
            "fields": "|".join(record),
        }
        for path, file_records in records_by_path.items()
        for record_no, record in enumerate(file_records)
        if len(record) != len(file_records[0])
    ]


def header_drift_by_year(data_dir: str) -> list[dict]:
    headers = defaultdict(list)
    for path, content in _folder(data_dir).items():
        for kind_and_year in classify_file(path):
            if len(columns := header(content)) > 1:
                headers[kind_and_year].append(columns)
    rows, previous_columns = [], defaultdict(set)
    for (kind, year), year_headers in sorted(headers.items()):
        current_columns = set().union(*year_headers)
        for name in current_columns | previous_columns[kind]:
            change = (
                "removed"
                if name not in current_columns
                else "kept" if name in previous_columns[kind] else "added"
            )
            file_count = sum(name in columns for columns in year_headers)
            rows.append(
                {
                    "kind": kind,
                    "ano": year,
                    "column_name": name,
                    "files": file_count,
                    "year_files": len(year_headers),
                    "change": change,
                }
            )
        previous_columns[kind] = current_columns
    return rows
