"""Generate small edge-case input tables with frequent ties, duplicates, nulls and malformed values.

All people, voter numbers, addresses and corrupt files are synthetic test data.
"""

import json
import zipfile
from datetime import date, datetime, timedelta
from random import Random

from tests.helpers import build_zip

START_TIME = datetime(2026, 10, 4)

NAMES = [
    *[
        "JOÃO LIMA",
        "JOAO LIMA",
        "João  Lima",
        " JOÃO LIMA\xa0",
        "JOÃO LIMA\t",
        "JOÃO LIMAS",
        "JOÃO LIMA REIS",
    ],
    *[
        "ANA REIS",
        "ANA REIS",
        "EVA LUZ",
        "IVO PAZ",
        'RUI "TIO", MELO',
        "A",
        "AB",
        "\N{GRINNING FACE}B",
        "ﬁB",
    ],
    *["LINE\nBREAK", "CR\r\nLF\r", "back\\slash", "#NULO#", "...", "", "  ", None],
]
OFFICES = ["GOVERNADOR", "GOVERNADOR", "SENADOR", "PRESIDENTE", "PRESIDENTE"]
DIRTY_OFFICES = [
    *OFFICES * 3,
    " Presidente\t",
    "governador\xa0",
    "DEPUTADO FEDERAL",
    "",
    None,
]
STATES = ["SP", "SP", "SP", "RJ", "RJ", "BR", "", None]
PARTIES = ["PA", "PA", "PB", "PB", "PC", " pa\t", "#NULO#", "", None]
OUTCOMES = [
    "ELEITO",
    "ELEITO POR QP",
    *["NÃO ELEITO"] * 5,
    "2º TURNO",
    " ELEITO",
    "",
    None,
]
EDGE_CASE_COUNTS = [
    "0",
    "1.234",
    "1 234",
    "12,5",
    "-1",
    "+7",
    " 8 ",
    "\t9",
    "1.2345",
    "#NULO#",
    "",
    None,
    "9" * 19,
    "0" * 25 + "3",
]
URLS = [
    *[
        "https://a.example/1.pdf",
        "http://a.example/1.pdf",
        "https://WWW.A.example/1.pdf#p",
        "https://a.example/2.PDF",
    ],
    *[
        "https://b.example/x&y.pdf",
        "https://b.example/ç.pdf",
        "https://b.example/3.Pdf",
    ],
    *["https://b.example/4.pdf?v=2", " https://b.example/5.pdf", "/6.pdf"],
    *["HTTP://C.example?q=/A", "c.example?Q=/A", "http.pdf"],
    *(f"https://d.example/{number}.pdf" for number in range(25)),
]


def _random_timestamp(rng: Random, half_hours: int) -> datetime:
    """Return a timestamp on or one microsecond off a half-hour boundary, so gaps often hit exact thresholds."""
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(half_hours),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_vote_count(rng: Random) -> str | None:
    return rng.choice(
        [
            str(rng.randrange(400)),
            str(rng.randrange(400)),
            "100",
            rng.choice(EDGE_CASE_COUNTS),
        ]
    )


def _random_vote_record(rng: Random) -> dict:
    return {
        "sq_candidato": rng.choice([*range(1, 7), 99, None]),
        "ano_eleicao": rng.choice([2010, 2018, 2022]),
        "nr_turno": rng.choice([1, 1, 1, 1, 2, 2, 3, None]),
        "sg_uf": rng.choice(STATES),
        "cd_municipio": rng.choice([*range(1, 9), None]),
        "nr_zona": rng.choice([1, 1, 1, 2, 2, 3, None]),
        "ds_cargo": rng.choice(DIRTY_OFFICES),
        "nm_candidato": rng.choice(NAMES),
        "sg_partido": rng.choice(PARTIES),
        "qt_votos": _random_vote_count(rng),
        "ds_sit_tot_turno": rng.choice(OUTCOMES),
        "file_name": rng.choice(["sp.csv", "rj.csv", "br.csv", "BR.csv"]),
        "published_at": _random_timestamp(rng, 7),
    }


def _random_candidate_record(rng: Random) -> dict:
    return {
        "sq_candidato": rng.choice([rng.randrange(1, 7), *[rng.randrange(1, 95)] * 9]),
        "ano_eleicao": rng.choice([1998, 2010, 2018]),
        "nr_turno": rng.choice([1, 1, 1, 2, None]),
        "sg_uf": rng.choice(STATES),
        "ds_cargo": rng.choice(DIRTY_OFFICES),
        "nm_candidato": rng.choice(NAMES),
        "nm_urna_candidato": rng.choice(NAMES),
        "sg_partido": rng.choice(PARTIES),
        "nr_titulo": rng.choice([rng.randrange(70), rng.randrange(70), None]),
        "dt_nascimento": rng.choice([date(1960, 1, rng.randrange(1, 13))] * 2 + [None]),
        "ds_sit_tot_turno": rng.choice(OUTCOMES),
    }


def _random_staging_row(rng: Random) -> dict:
    year = rng.choice([2006, 2014, 2018, 2022])
    invalid_names = [
        f"staging_raw_{year}_bak",
        f"STAGING_RAW_{year}",
        f"staging_raw_{year}\n",
        "staging_raw_20301",
    ]
    return {
        "table_name": rng.choice([f"staging_raw_{year}"] * 12 + invalid_names),
        "ano": rng.choice(
            [
                *[str(year), ""] * 8,
                f" {year} ",
                f"{year}.0",
                "+2019",
                "999",
                "3000000000",
                None,
            ]
        ),
        "uf": rng.choice(STATES),
        "cargo": rng.choice([*OFFICES * 3, "", None]),
        "turno": rng.choice([1, 1, 1, 1, 2, None]),
        "nome": rng.choice(
            [*NAMES, *(f"GUEST {rng.randrange(60)}" for _ in range(12))]
        ),
        "partido": rng.choice(PARTIES),
        "votos": _random_vote_count(rng),
        "tipo_resultado": rng.choice(OUTCOMES),
    }


def _random_csv_file(rng: Random) -> bytes:
    columns = {
        "SG_UF": STATES,
        " ds_cargo ": DIRTY_OFFICES,
        "NR_TURNO": ["1", " 2 ", "1.0", ""],
        "NM_CANDIDATO": [*NAMES, "SEMI;COLON"],
        "NM_URNA_CANDIDATO": ["TIO", "TIA"],
        "SG_PARTIDO": PARTIES,
        "QT_VOTOS": EDGE_CASE_COUNTS,
        "QT_VOTOS_NOMINAIS_VÁLIDOS": ["5", "6"],
        "DS_SITUAÇÃO_CANDIDATO_TOT": OUTCOMES,
        f"EXTRA_{rng.randrange(6)}": ["x\x85y"],
    }
    header = rng.sample(list(columns), rng.randrange(7, len(columns) + 1))

    def format_line(fields: list[str]) -> str:
        needs_quotes = [
            rng.random() < 0.3 or set(field) & set(';"\r\n') for field in fields
        ]
        return ";".join(
            '"' + field.replace('"', '""') + '"' if quoted else field
            for field, quoted in zip(fields, needs_quotes)
        )

    def build_record() -> list[str]:
        fields = [rng.choice(columns[name]) or "" for name in header]
        return rng.choice(
            [*[fields] * 8, fields[:-2], [*fields, ""], [*fields, "surplus"], [], [" "]]
        )

    line_ending = rng.choice(["\n", "\r\n"])
    lines = [
        *rng.choice([[], [""]]),
        format_line(header),
        *(format_line(build_record()) for _ in range(rng.randrange(14))),
    ]
    return (line_ending.join(lines) + rng.choice(["", line_ending])).encode(
        "latin-1", "replace"
    )


def _random_data_files(rng: Random) -> list[dict]:
    def random_path() -> str:
        year = rng.choice([1998, 2014, 2018, 2026])
        state = rng.choice(["SP", "RJ", "MG"])
        names = [
            f"votacao_candidato_munzona_{year}_{state}.csv",
            f"consulta_cand_{year}_{state}.csv",
        ]
        return rng.choice(["", "", "sub folder/"]) + rng.choice(
            [*names * 2, f"old-candidatos-{year}.csv.bak"]
        )

    contents = {random_path(): _random_csv_file(rng) for _ in range(30)}
    standalone_paths = list(contents)
    for name in [
        "a.zip",
        "b.zip",
        "c.zip",
        "consulta_cand_2018_all.zip",
        "UPPER.ZIP",
        "sub folder/deep.zip",
    ]:
        contents[name] = build_zip(
            {
                "sub folder/": b"",
                **{random_path(): _random_csv_file(rng) for _ in range(6)},
            }
        )
    zip_to_corrupt = build_zip(
        {"consulta_cand_2022_AC.csv": _random_csv_file(rng), "z.txt": b"intact"},
        zipfile.ZIP_STORED,
    )
    valid_csv = b"DS_CARGO;NM_CANDIDATO;QT_VOTOS\nSENADOR;ANA;9"
    contents |= {
        "unpacked.zip": build_zip(
            {name: _random_csv_file(rng) for name in standalone_paths[:3]}
        ),
        "nested.zip": build_zip(
            {
                "inner.zip": build_zip(
                    {"consulta_cand_2010_AC.csv": _random_csv_file(rng)}
                )
            }
        ),
        "no members.zip": build_zip({"folder/": b""}),
        "bad checksum.zip": zip_to_corrupt.replace(b"intact", b"broken"),
        "cut off.zip": contents["a.zip"][:100],
        "empty.zip": b"",
        "_2018/votacao_candidato_munzona_2018_RJ.csv": valid_csv,
        "_votacao_candidato_munzona_2018_MG.csv": valid_csv,
        ".consulta_cand_2018_hidden.csv": valid_csv,
        "notes.txt": b"",
        "stale.zip": build_zip(
            {
                "notes.txt": b"",
                "_votacao_candidato_munzona_2018_MG.csv": valid_csv + b"0",
            }
        ),
        "steps.zip": build_zip(
            {
                "./notes.txt": b"",
                "../consulta_cand_2014_up.csv": valid_csv,
                "x/../a//b.txt": b"1",
            }
        ),
        "consulta_cand_2014_no_office.csv": b"NM_CANDIDATO\rANA\rRUI",
        "consulta_cand_2014_is_csv.zip": _random_csv_file(rng),
        "consulta_cand_2014_votacao_candidato_munzona_2018_consulta_cand_2014_.csv": _random_csv_file(
            rng
        ),
        "consulta_cand_2018_folder/notes.txt": _random_csv_file(rng),
        "consulta_cand_2018_empty.csv": b"",
        "consulta_cand_2018_blank.csv": b"\r\n\n",
        "votacao_candidato_munzona_2006_error.csv": b"<html>503</html>",
    }
    return [
        {
            "file_path": name,
            "modified_at": _random_timestamp(rng, 3),
            "content": content,
        }
        for name, content in contents.items()
    ]


def _random_sparse_object(rng: Random, **choices: list) -> dict:
    """Return a random dict in which any key may be missing or null."""
    return {
        key: rng.choice([*values * 4, None])
        for key, values in choices.items()
        if rng.random() < 0.88
    }


PACKAGE_NAMES = [
    "resultados-2018",
    "resultados_2022_x",
    "Resultados 2014-b",
    "candidatos",
    "apuração",
    "",
]


def _random_package(rng: Random) -> dict:
    resources = [
        _random_sparse_object(
            rng,
            id=["r1", "r2", ""],
            name=["Votação  Nominal, por Município e Zona", "Perﬁl 2º", "votação", ""],
            title=["votacao_candidato_munzona"],
            description=["candidato-munzona", "outro"],
            format=["CSV"],
            url=[
                "https://f.example/a.zip",
                "https://f.example/x/b.csv",
                "b.csv",
                "https://f.example/deep.zip",
                "c.CSV",
            ],
            last_modified=["2026-01-01", "2026-02-02"],
            size=[1, 2**40],
        )
        for _ in range(rng.randrange(4))
    ]
    return _random_sparse_object(
        rng,
        name=[*PACKAGE_NAMES, "\xa0resultados-2018\t"],
        title=[
            "Resultados - 2022",
            " RESULTADOS\xa0-2020 é",
            "Resultados - 2022é",
            "Resultados - 1998",
            "Outro",
            " ",
        ],
        metadata_modified=["2026-03-03", "2026-04-04"],
        resources=[resources],
    )


def _random_json_body(
    rng: Random, payload: object, invalid_payloads: list
) -> str | None:
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "<html>503</html>",
        text[:-1],
        text + "]",
        text + " x",
        text.replace('"', "'") + ",",
    ]
    malformed[1] = text + ',"x":1' if len(text) % 2 else malformed[1]
    return rng.choice(
        [text, f" {text}\n"] * 20
        + malformed
        + [json.dumps(invalid) for invalid in invalid_payloads]
    )


def _random_api_response(rng: Random, result: dict) -> str | None:
    unsuccessful = [
        {"result": result},
        {"success": False, "result": result},
        {"success": "true", "result": result},
        [],
    ]
    return _random_json_body(
        rng, {"success": True, "result": result}, [*unsuccessful, {"success": True}]
    )


def _random_search_responses(rng: Random) -> list[dict]:
    return [
        {
            "search_id": search_id,
            "page_no": page_no,
            "query_text": "resultados",
            "search_year": rng.choice([2010, 2014, 2022, None]),
            "fetched_at": _random_timestamp(rng, 9),
            "body": _random_api_response(
                rng,
                _random_sparse_object(
                    rng,
                    count=[4, 9, 50],
                    results=[[_random_package(rng) for _ in range(rng.randrange(6))]],
                ),
            ),
        }
        for search_id in range(30)
        for page_no in rng.sample([1, 2, 3, 4, 20_000, 40_000], rng.randrange(1, 6))
    ]


def _build_mixed_type_responses() -> tuple[list[dict], list[dict]]:
    """Build search and detail responses whose resource lists mix objects with strings, numbers and arrays."""
    rng = Random(2)
    invalid_resources = [
        "x",
        5,
        None,
        True,
        [{"url": "nested.zip"}],
        '{"url": "quoted.zip", "size": 1}',
        {},
    ]

    def build_package(index: int) -> dict:
        files = [
            {"url": f"u{index}.zip", "size": 1},
            {"name": "votacao_candidato_munzona", "size": None},
        ]
        resources = (
            ["x", files[0]]
            if index == 0
            else rng.sample([*invalid_resources, *files * 3], rng.randrange(1, 5))
        )
        return dict(
            rng.sample(
                [("name", f"resultados-2010-{index}"), ("resources", resources)], 2
            )
        )

    def build_row(result: dict) -> dict:
        body = dict(rng.sample([("success", True), ("result", result)], 2))
        return {"fetched_at": START_TIME, "body": json.dumps(body)}

    search_fields = {"page_no": 1, "query_text": "resultados", "search_year": 2014}
    search_responses = [
        {
            "search_id": 100 + index,
            **search_fields,
            **build_row(
                {
                    "results": [build_package(index), build_package(index + 1)],
                    "count": 9,
                }
            ),
        }
        for index in range(0, 24, 2)
    ]
    detail_responses = [
        {
            "response_id": 100 + index,
            "package_name": f"resultados-2010-{index}",
            **build_row(build_package(index)),
        }
        for index in range(0, 24, 2)
    ]
    return search_responses, detail_responses


def _random_feed(rng: Random) -> str | None:
    edge_case_entries = [
        {},
        {"url": None},
        {"url": ""},
        {"url": 5},
        {"sponsor": {"url": URLS[0]}},
        None,
        3,
        '{"url": "x"}',
        [{"url": "y"}],
    ]
    entries = [
        rng.choice([{"url": rng.choice(URLS)}] * 3 + [rng.choice(edge_case_entries)])
        for _ in range(rng.randrange(5))
    ]
    return _random_json_body(rng, entries, [{"url": URLS[0]}, None, "[]"] * 5)


def _random_page(rng: Random) -> str | None:
    templates = [
        *[
            '<a href="{}">x</a>',
            "<A HREF='{}'>",
            "<li><a target=_blank href={}>",
            '<a title="a > b"\n href = "{}"/>',
        ],
        *[
            '<a href="{}" href="https://second.example/x.pdf">',
            "<a title=\"href='{}'\">",
            '<a data-href="{}" href>',
        ],
        *[
            '<!-- <a href="{}"> -->',
            "<script>'<a href=\"{}\">'</script>",
            '<STYLE><a href="{}"></style >',
        ],
        *[
            '<link href="{}">',
            '<abbr href="{}">',
            "<img alt='<a href=\"{}\">'>",
            '1 < 2 <a href="{}">',
        ],
    ]
    links = (
        rng.choice(URLS)
        .replace("&", "&amp;")
        .replace("ç", rng.choice(["ç", "&ccedil;", "&#231;"]))
        for _ in range(9)
    )
    return rng.choice(
        [*["".join(rng.choice(templates).format(link) for link in links)] * 9, None]
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng, (mixed_search_responses, mixed_detail_responses) = (
        Random(seed),
        _build_mixed_type_responses(),
    )
    return {
        "vote_records": [_random_vote_record(rng) for _ in range(4000)],
        "candidate_records": [_random_candidate_record(rng) for _ in range(130)],
        "staging_rows": [_random_staging_row(rng) for _ in range(600)],
        "data_files": _random_data_files(rng),
        "party_labels": [{"party_label": label} for label in ["PA", "PA", "pb", None]],
        "candidate_labels": [
            {"candidate_label": label} for label in [*NAMES[::2], *NAMES[1:7], None]
        ],
        "search_responses": _random_search_responses(rng) + mixed_search_responses,
        "detail_responses": [
            {
                "response_id": response_id,
                "package_name": rng.choice(PACKAGE_NAMES),
                "fetched_at": _random_timestamp(rng, 2),
                "body": _random_api_response(rng, _random_package(rng)),
            }
            for response_id in range(9)
        ]
        + mixed_detail_responses,
        "poll_feeds": [
            {
                "fetch_id": fetch_id,
                "feed_url": rng.choice(["f1", "f2", "F2"]),
                "fetched_at": _random_timestamp(rng, 30),
                "body": _random_feed(rng),
            }
            for fetch_id in range(120)
        ],
        "poll_pages": [
            {
                "fetch_id": fetch_id,
                "page_url": rng.choice(["p1", "p2"]),
                "fetched_at": _random_timestamp(rng, 30),
                "html": _random_page(rng),
            }
            for fetch_id in range(40)
        ],
        "poll_queue": [
            {
                "url": url,
                "source": rng.choice(["538", "abrapel"]),
                "added_ts": rng.randrange(3),
                "downloaded": rng.choice([0, 1, None]),
            }
            for url in [*URLS[:4], *URLS[8:16]]
        ],
    }
