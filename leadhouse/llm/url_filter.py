"""URL allowlist and blocklist filtering using bit-parallel wildcard matching.

Each rule is a sequence of states, one bit per state, and the sequences are packed contiguously into 64-bit words.
One shift, two ANDs and an OR per character then advance every rule for a whole batch of URLs (Baeza-Yates and
Gonnet, "A new approach to text searching", 1992). Matching requires no backtracking and no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.llm.tasks import derive_columns

ALLOW, BLOCK = "allow", "block"
WORD_BITS = 64
STATE_WORDS_AT_ONCE = 1 << 18
_GLOB_TOKEN = re.compile(r"\*+|\\?.", re.DOTALL)
_FINAL_DOT_AND_PORT = re.compile(r"\.?(?::[0-9]*+)?\Z")


@dataclass(frozen=True)
class SiteRule:
    """Matches a host and its subdomains when the URL path starts with `path`. Both are matched literally."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path

    def globs(self) -> list[str]:
        """Return the equivalent glob patterns over host and path."""
        escaped = re.sub(r"([*?\\])", r"\\\1", self.name)
        return [f"{escaped}**", f"*.{escaped}**"]


@dataclass(frozen=True)
class GlobRule:
    r"""Matches a glob pattern against the entire `canonical_url`.

    `?` matches one character and `*` any sequence of characters, both excluding `/`. `**` matches any sequence,
    and `\` escapes the next character.
    """

    verdict: str
    pattern: str


# Keywords that indicate gambling, adult, drug, spam and tracking hosts; paths of account pages and binary downloads.
UNWANTED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)
UNWANTED_PATHS = (
    "wp-admin/**",
    "wp-login.php",
    "cgi-bin/**",
    "login",
    "cart",
    "**.exe",
    "**.apk",
    "**.torrent",
)
BLOCKLIST = (
    *(
        GlobRule(BLOCK, f"{prefix}{word}{separator}*/**")
        for word in UNWANTED_HOST_WORDS
        for prefix in ("", "*.", "*-")
        for separator in ".-"
    ),
    *(GlobRule(BLOCK, f"*/{path}") for path in UNWANTED_PATHS),
)


class GlobAutomaton:
    """A multi-pattern Shift-And automaton. Each `*` or `**` wildcard is a self-loop on the preceding state."""

    def __init__(self, patterns: Sequence[str]):
        start_states = []
        final_states = []
        any_char = []
        loops = []
        slash_loops = []
        transitions: dict[str, list[int]] = {"/": []}
        state = 0
        for pattern in patterns:
            start_states.append(state)
            for token in _GLOB_TOKEN.findall(pattern):
                if token[0] == "*":
                    (loops if token == "*" else slash_loops).append(state)
                else:
                    state += 1
                    (
                        any_char
                        if token == "?"
                        else transitions.setdefault(token[-1], [])
                    ).append(state)
            final_states.append(state)
            state += 1
        self._words = state // WORD_BITS + 1
        self._finals = np.array(final_states)
        self._start, self._accept = self._mask(start_states), self._mask(final_states)
        # One mask row per literal character in the patterns, plus a final row for all other characters.
        literals = sorted(transitions)
        self._alphabet = np.array([ord(symbol) for symbol in literals], np.uint32)
        symbols = [*literals, None]
        self._enter = np.array(
            [
                self._mask(transitions.get(s, []) + (any_char if s != "/" else []))
                for s in symbols
            ]
        )
        self._stay = np.array(
            [self._mask(slash_loops + (loops if s != "/" else [])) for s in symbols]
        )

    def _mask(self, states: list[int]) -> np.ndarray:
        bits = np.zeros(self._words * WORD_BITS, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def first_matches(self, texts: Sequence[str]) -> list[int | None]:
        """Return the index of the first pattern that fully matches each text, or None if there is no match."""
        batch_size = max(STATE_WORDS_AT_ONCE // self._words, 1)
        matches = []
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_index]
            lowest_state = word_index * WORD_BITS + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches += np.where(
                bits != 0, np.searchsorted(self._finals, lowest_state), None
            ).tolist()
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Return the active states after each text. Sorting by length keeps unfinished texts in a contiguous slice."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = np.where(
            np.isin(code_points, self._alphabet),
            np.searchsorted(self._alphabet, code_points),
            -1,
        )
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(lengths)
        offsets = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, num_finished in enumerate(
            np.searchsorted(lengths[order], np.arange(lengths.max()), "right")
        ):
            active = states[num_finished:]
            symbol = symbols[offsets[num_finished:] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(WORD_BITS - 1)
            states[num_finished:] = (
                shifted & self._enter[symbol] | active & self._stay[symbol]
            )
        return states[np.argsort(order)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL column.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path runs from there
    to the next `?` or `#`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def canonical_url(host: str, path: str) -> str:
    """Normalize a host and path into a lowercase, percent-decoded URL.

    Strips the user info, port and trailing dot from the host, resolves `./` and `../`, and collapses repeated
    slashes. A `%` that does not start a valid escape is left unchanged, while adjacent escapes are still decoded.
    """
    hostname = _FINAL_DOT_AND_PORT.sub("", unquote(host.rpartition("@")[2])).replace(
        "/", "%2f"
    )
    segments, resolved = unquote(path).split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/".join([hostname, *resolved]).lower()


def evaluate_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = BLOCKLIST,
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `pattern` and `verdict` for each row's `url`, overwriting columns with those names.

    `rule` is the longest rule in `sites` that matches the host and path before canonicalization, with ties broken
    by list order. `pattern` is the first rule in `globs` that matches the canonical URL. The verdict comes from the
    site rule, falling back to the glob rule and then `default`. A null URL or one without `://` has an empty host
    and path. URLs are not truncated, duplicate rows are evaluated independently, other columns pass through, and
    empty input yields empty output.
    """
    site_globs = [
        (site, glob)
        for site in sorted(sites, key=lambda site: -len(site.name))
        for glob in site.globs()
    ]
    site_automaton = GlobAutomaton([glob for _, glob in site_globs])
    glob_automaton = GlobAutomaton([glob.pattern for glob in globs])

    def resolve_verdict(
        site_match: int | None, glob_match: int | None
    ) -> tuple[str | None, str | None, str]:
        site = None if site_match is None else site_globs[site_match][0]
        glob = None if glob_match is None else globs[glob_match]
        return (
            site and site.name,
            glob and glob.pattern,
            (site or glob).verdict if site or glob else default,
        )

    def evaluate_batch(urls: pa.StructArray) -> list:
        hosts, paths = urls.flatten()
        url_parts = list(zip(hosts.to_pylist(), paths.to_pylist()))
        site_matches = site_automaton.first_matches(
            [host + path for host, path in url_parts]
        )
        glob_matches = glob_automaton.first_matches(
            [canonical_url(host, path) for host, path in url_parts]
        )
        return [hosts, paths, *zip(*map(resolve_verdict, site_matches, glob_matches))]

    urls = F.struct(*host_and_path(pages["url"].cast("string")))
    return derive_columns(
        pages,
        urls,
        "host string, path string, rule string, pattern string, verdict string",
        evaluate_batch,
    )
