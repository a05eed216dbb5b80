"""Brute-force reference for the catalog resource search, processing searches and pages sequentially."""

import json
import re
from collections import Counter, defaultdict

from tests.brute_force.text import folded
from tests.helpers import read_table_rows

KEYWORDS = [
    "votacao_candidato_munzona",
    "votacao candidato munzona",
    "votacao nominal por municipio e zona",
]
CATALOG_URL = "https://catalog.example"
COUNTERS = [
    "packages_seen",
    "resultados_datasets",
    "resources_seen",
    "resources_matched",
    "search_failures",
    "show_failures",
]


def _parse_result(body: str | None) -> dict | None:
    try:
        response = json.loads(body or "")
    except ValueError:
        return None
    return (
        (response.get("result") or {})
        if isinstance(response, dict) and response.get("success") is True
        else None
    )


def _resources(package: dict) -> list[dict]:
    return [
        resource if isinstance(resource, dict) else {}
        for resource in package.get("resources") or []
    ]


def _build_search_text(resource: dict) -> str:
    return folded(
        " ".join(
            resource.get(field) or ""
            for field in ("name", "description", "format", "url")
        )
    )


def fold_resource_text(data_dir: str) -> list[dict]:
    return [
        {
            "search_id": page["search_id"],
            "page_no": page["page_no"],
            "position": position,
            "resource_position": resource_position,
            "search_text": _build_search_text(resource),
            "keywords": ",".join(
                keyword
                for keyword in KEYWORDS
                if keyword in _build_search_text(resource)
            ),
        }
        for page in read_table_rows(data_dir, "search_responses")
        for position, package in enumerate(
            (_parse_result(page["body"]) or {}).get("results") or [], 1
        )
        for resource_position, resource in enumerate(_resources(package), 1)
    ]


def _build_dataset_events(
    listing: dict, package: dict, package_details: dict
) -> list[tuple[str, dict]]:
    name, title = ((package.get(field) or "").strip() for field in ("name", "title"))
    year = re.match(r"(?i)resultados\s*-\s*(20\d\d)\b", title) or re.match(
        r"(?i)resultados[-_ ]*(20\d\d)\b", name
    )
    if not year:
        return []
    events, resources = [("resultados_datasets", listing)], _resources(package)
    if name and not (resources and all("size" in resource for resource in resources)):
        if package_details.get(name) is None:
            events.append(
                (
                    "show_failures",
                    listing | {"stage": "package_show", "dataset_name": name},
                )
            )
        else:
            resources = _resources(package_details[name])
    for resource_position, resource in enumerate(resources, 1):
        resource_row = listing | {
            "resource_position": resource_position,
            "year": int(year[1]),
            "dataset_title": title or name,
            "dataset_name": name,
            "dataset_url": CATALOG_URL + (name and f"/dataset/{name}"),
            "resource_name": resource.get("name") or resource.get("title") or "",
            **{
                f"resource_{field}": resource.get(field) or ""
                for field in ("id", "url")
            },
            **{
                f"resource_{field}": resource.get(field)
                for field in ("format", "description", "last_modified", "size")
            },
        }
        events.append(("resources_seen", resource_row))
        if any(keyword in _build_search_text(resource) for keyword in KEYWORDS):
            events.append(("resources_matched", resource_row))
    return events


def _build_events_by_search(data_dir: str) -> dict[int, list[tuple[str, dict]]]:
    """Return the ``(counter name, detail row)`` events for each search ID."""
    details = sorted(
        read_table_rows(data_dir, "detail_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    package_details = {
        row["package_name"]: _parse_result(row["body"]) for row in details
    }
    events_by_search = defaultdict(list)
    packages_read = Counter()
    finished_searches = set()
    for page in sorted(
        read_table_rows(data_dir, "search_responses"), key=lambda page: page["page_no"]
    ):
        search_id = page["search_id"]
        result = _parse_result(page["body"])
        if search_id in finished_searches:
            continue
        events = events_by_search[search_id]
        page_key = {"search_id": search_id, "page_no": page["page_no"]}
        if result is None:
            events.append(
                (
                    "search_failures",
                    page_key
                    | {"position": 0, "stage": "package_search", "dataset_name": None},
                )
            )
        packages = (result or {}).get("results") or []
        for position, package in enumerate(packages, 1):
            events += [
                ("packages_seen", page_key),
                *_build_dataset_events(
                    page_key | {"position": position}, package, package_details
                ),
            ]
        packages_read[search_id] += len(packages)
        if not packages or packages_read[search_id] >= (result.get("count") or 0):
            finished_searches.add(search_id)
    return events_by_search


def search_catalog_resources(data_dir: str) -> list[dict]:
    successful_searches = (
        events
        for events in _build_events_by_search(data_dir).values()
        if "search_failures" not in dict(events)
    )
    return [
        row
        for events in successful_searches
        for kind, row in events
        if kind == "resources_matched"
    ]


def catalog_search_counters(data_dir: str) -> list[dict]:
    counts_by_search = {
        search_id: Counter(kind for kind, _ in events)
        for search_id, events in _build_events_by_search(data_dir).items()
    }
    return [
        {
            "search_id": search_id,
            **{name: counts[name] for name in COUNTERS},
            "failures": counts["search_failures"] + counts["show_failures"],
        }
        for search_id, counts in counts_by_search.items()
    ]


def failures_without_messages(data_dir: str) -> list[dict]:
    rows = [
        row
        for events in _build_events_by_search(data_dir).values()
        for kind, row in events
        if kind.endswith("_failures")
    ]
    return [row | {"url": f"{CATALOG_URL}/api/3/action/{row['stage']}"} for row in rows]


def discovered_files_to_import(data_dir: str) -> list[dict]:
    existing_files = {
        row["file_path"].split("/")[-1]
        for row in read_table_rows(data_dir, "data_files")
    }
    staging_tables = {
        row["table_name"] for row in read_table_rows(data_dir, "staging_rows")
    }
    matches_by_file = defaultdict(list)
    for match in search_catalog_resources(data_dir):
        if match["resource_url"].endswith((".zip", ".csv")):
            matches_by_file[match["year"], match["resource_url"].split("/")[-1]].append(
                match
            )
    return [
        {
            "year": year,
            "file_name": name,
            "url": min(match["resource_url"] for match in matches),
            "size": max(
                {match["resource_size"] for match in matches} - {None}, default=None
            ),
            "on_disk": name in existing_files,
            "year_staged": f"staging_raw_{year}" in staging_tables,
        }
        for (year, name), matches in matches_by_file.items()
    ]
