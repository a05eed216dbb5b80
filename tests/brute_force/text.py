"""Brute-force reference for character-level text normalization, parsing and comparison."""

import re
import unicodedata

OFFICES = ("GOVERNADOR", "SENADOR", "PRESIDENTE")
SPACES = "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character) == "Zs"
)


def folded(text: str | None) -> str:
    unaccented = "".join(
        filter(
            lambda character: not unicodedata.combining(character),
            unicodedata.normalize("NFKD", text or ""),
        )
    )
    return " ".join(re.findall(r"\w+", unaccented.lower()))


def votes(text: str | None) -> int:
    value = int(
        "0"
        + "".join(character for character in text or "" if character in "0123456789")
    )
    return value if value < 2**63 else 0


def integer(text: str | None, bits: int) -> int | None:
    is_integer = re.fullmatch(" *[+-]?[0-9]+ *", text or "") and -(
        2 ** (bits - 1)
    ) <= int(text) < 2 ** (bits - 1)
    return int(text) if is_integer else None


def normalize_code(text: str | None) -> str:
    return (text or "").strip().upper()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[j - 1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def compute_summary_metrics(results: list[tuple[int, int]]) -> dict:
    """Aggregate ``(year, votes)`` pairs into the summary columns."""
    years = sorted({year for year, _ in results})
    return {
        "total_votes": sum(count for _, count in results),
        "num_years": len(years),
        "years_list": ",".join(map(str, years)),
        "possible_reelection": len(years) > 1,
    }
