"""Secret scanning that links the parts of a credential, in built-in functions only.

A credential has up to three roles: an identifier, a secret and an endpoint. Some parts are telling
on their own. Others, such as a user name, a URL or a short password, are weak: they are reported
only beside a complementary part. A secret complements an identifier or an endpoint, and the
reverse.

Parts are linked by an interval join. Each part's span is widened by a reach and clipped to its
scope, which is its paragraph or configuration section, and is joined with the complementary parts
that meet this interval. No scope leaves its document, so the join runs on each row's sorted arrays,
by binary search: nothing is shuffled, and no pairs are formed beyond the reach.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column
from tallyframe.llm.arrays import count_leading, let, replace_spans, running_totals
from tallyframe.llm.columns import text_of

MAX_PAIR_DISTANCE = 200

_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_PASSWORD = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
_ACCOUNT = (
    rf"(?i:user_?name|user|login|account|client_?id|key_?id){_ASSIGNMENT}([\w.@-]+)"
)
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)"
_URL_USER = r"[^\s:/@]+"
_URL_PASSWORD = r"[^\s/@]+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z\x20]{0,20}PRIVATE KEY-----((?:[^-]++|-(?!----))++)(?=-----END)"
)
# A blank line or the header of a configuration section starts a new scope.
_SCOPE_BREAK = r"\n[\x20\t\r]*\n|\n(?=\[[^\[\]\n]+\]\r?\n)"


@dataclass(frozen=True)
class CredentialKind:
    """A part is group 1, which ends each match of ``pattern``, if it fits ``check``.

    A part of a ``named`` kind can be reported along with its name, which is the rest of the match.
    """

    name: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = True
    named: bool = False


# Spans that start at the same place are listed in this order.
KINDS = (
    CredentialKind("assign", "secret", _PASSWORD, "^.{12}", weak=False, named=True),
    CredentialKind("access", "identifier", "(AKIA[A-Z0-9]{14,})", weak=False),
    CredentialKind("hex", "secret", "([0-9a-f]{16,})", weak=False),
    CredentialKind(
        "private_key", "secret", _PRIVATE_KEY, "[A-Za-z0-9+/]{32}", weak=False
    ),
    CredentialKind("bearer", "secret", r"Bearer\x20+([\w.~+/=-]{16,})"),
    CredentialKind("short_password", "secret", _PASSWORD, "^.{4,11}$"),
    CredentialKind(
        "random_key",
        "secret",
        "([A-Za-z0-9+/]{32,})",
        r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])",
    ),
    CredentialKind("url_password", "secret", f"://{_URL_USER}:({_URL_PASSWORD})(?=@)"),
    CredentialKind("account", "identifier", _ACCOUNT),
    CredentialKind("url_user", "identifier", f"://({_URL_USER})(?=:{_URL_PASSWORD}@)"),
    CredentialKind("url_host", "endpoint", f"://(?:{_URL_PASSWORD}@)?{_HOST}"),
    CredentialKind(
        "host",
        "endpoint",
        rf"(?i:host_?name|host|server|endpoint){_ASSIGNMENT}(?>{_HOST})(?!://)",
    ),
)


def _match_spans(text: Column, pattern: str) -> Column:
    """Where the leftmost, non-overlapping matches lie: the lengths of gaps and matches, summed."""

    def placed(matches: Column) -> Column:
        lengths = let(
            F.split(text, pattern),
            lambda gaps: F.transform(
                matches, lambda each, at: F.length(gaps[at]) + F.length(each)
            ),
        )
        return F.zip_with(
            matches,
            running_totals(lengths),
            lambda each, end: F.struct(
                (end - F.length(each)).alias("start"), end.alias("end")
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _extract_parts_by_kind(
    text: Column, pattern: str, kinds: list[CredentialKind]
) -> Column:
    """An array of parts for each of the ``kinds`` that share ``pattern``; none without matches."""

    def of_kind(kind: CredentialKind, found: Column) -> Column:
        def as_part(match: Column) -> Column:
            start = match["end"] - F.length(match["value"])
            return F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("number"),
                match["end"].alias("end"),
                (match["start"] if kind.named else start).alias("name_start"),
            )

        return F.transform(
            F.filter(found, lambda each: each["value"].rlike(kind.check)), as_part
        )

    def placed(values: Column) -> Column:
        found = F.zip_with(
            values,
            _match_spans(text, pattern),
            lambda value, span: span.withField("value", value),
        )
        parts = let(
            found, lambda each: F.array(*(of_kind(kind, each) for kind in kinds))
        )
        return F.when(F.size(values) > 0, parts).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 1), placed)


def _parts(text: Column, kinds: Iterable[CredentialKind]) -> Column:
    """The parts of ``kinds``, as one array per kind. In each, both starts and ends ascend."""
    by_pattern: dict[str, list[CredentialKind]] = {}
    for kind in kinds:
        by_pattern.setdefault(kind.pattern, []).append(kind)
    return F.concat(
        *(_extract_parts_by_kind(text, *group) for group in by_pattern.items())
    )


def _extract_candidates(text: Column) -> Column:
    """The ``secrets``, the ``others`` that could complement them, and the ``breaks`` of scopes."""
    others = [kind for kind in KINDS if kind.role != "secret"]
    strong = _parts(text, (kind for kind in others if not kind.weak))

    def beside(secrets: Column) -> Column:
        # Most texts have no secret. Nothing can be linked in them, so weak parts needn't be sought.
        can_link = F.size(F.flatten(secrets)) > 0
        breaks = _match_spans(text, _SCOPE_BREAK)["end"]
        return F.struct(
            secrets.alias("secrets"),
            F.when(can_link, _parts(text, others)).otherwise(strong).alias("others"),
            F.when(can_link, breaks).otherwise(F.array()).alias("breaks"),
        )

    return let(_parts(text, (kind for kind in KINDS if kind.role == "secret")), beside)


def _search_interval(part: Column, breaks: Column, reach: int) -> Column:
    """The closed range in which a partner must end or start: in reach, and in a shared scope.

    A part that holds a break, as a key with a header does, is in the scopes on both sides of it.
    """
    opening = F.get(
        breaks, count_leading(breaks, lambda place: place <= part["start"]) - 1
    )
    closing = F.get(breaks, count_leading(breaks, lambda place: place < part["end"]))
    return F.struct(
        F.greatest(part["start"] - reach, opening + 1).alias("low"),
        F.least(part["end"] + reach, closing - 1).alias("high"),
    )


def _filter_overlapping(parts: Column, interval: Column) -> Column:
    """Those ``parts`` of one kind that meet ``interval``."""
    not_after = count_leading(parts, lambda part: part["start"] <= interval["high"])
    return let(
        count_leading(parts, lambda part: part["end"] < interval["low"]),
        lambda before: F.slice(parts, before + 1, not_after - before),
    )


def _interval_join(
    parts: Column, others: Column, breaks: Column, reach: int, shown: str
) -> Column:
    """All ``parts``, each with the starts of its ``partners`` among the ``others``.

    The starts in the result are taken from the field ``shown``.
    """

    def with_partners(part: Column) -> Column:
        near = let(
            _search_interval(part, breaks, reach),
            lambda interval: F.flatten(
                F.transform(others, lambda kind: _filter_overlapping(kind, interval))
            ),
        )
        # A stretch of text that fits two roles doesn't vouch for itself.
        apart = F.filter(
            near, lambda x: (x["end"] <= part["start"]) | (x["start"] >= part["end"])
        )
        partners = F.sort_array(F.array_distinct(apart[shown]))
        return part.withField("start", part[shown]).withField("partners", partners)

    return F.transform(F.flatten(parts), with_partners)


def _get_kind_attribute(part: Column, attribute: str) -> Column:
    return F.array(*(F.lit(getattr(kind, attribute)) for kind in KINDS))[part["number"]]


def credential_spans(
    text: Column, reach: int = MAX_PAIR_DISTANCE, *, with_names: bool = False
) -> Column:
    """The reported parts of a text that isn't null, by start and then in the order of ``KINDS``."""
    shown = "name_start" if with_names else "start"

    def joined(sides: Column) -> Column:
        secrets = sides["secrets"]
        others = sides["others"]
        breaks = sides["breaks"]
        return F.concat(
            _interval_join(secrets, others, breaks, reach, shown),
            _interval_join(others, secrets, breaks, reach, shown),
        )

    parts = let(let(text, _extract_candidates), joined)
    reported = F.filter(
        parts, lambda x: ~_get_kind_attribute(x, "weak") | (F.size(x["partners"]) > 0)
    )
    return F.transform(
        F.sort_array(reported),
        lambda part: F.struct(
            _get_kind_attribute(part, "name").alias("kind"),
            _get_kind_attribute(part, "role").alias("role"),
            *(part[name].alias(name) for name in ("start", "end", "partners")),
        ),
    )


def find_credentials(
    docs: DataFrame,
    text_column: str = "text",
    reach: int = MAX_PAIR_DISTANCE,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Add ``credentials``: the ``kind``, ``role``, ``start``, ``end`` and ``partners`` of parts.

    Places are in code points, with the end exclusive. ``partners`` holds the starts of the
    complementary parts in the same scope that are at most ``reach`` code points away. Null and
    empty texts have no parts. Texts of any length are scanned whole, and each row on its own, so
    repeated rows get equal results.

    An ``assign`` part is the assigned value, or ``with_names`` the whole assignment from its
    keyword on. The same parts are linked either way.
    """
    spans = credential_spans(text_of(text_column), reach, with_names=with_names)
    return docs.withColumn("credentials", spans)


def redact_credentials(
    docs: DataFrame,
    text_column: str = "text",
    reach: int = MAX_PAIR_DISTANCE,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Put ``mask`` for all that ``find_credentials`` reports, once for overlapping parts.

    No row goes, and texts without credentials, null ones too, stay as they are.
    """
    spans = credential_spans(text_of(text_column), reach)
    text = F.make_valid_utf8(column(text_column))
    return docs.withColumn(text_column, replace_spans(text, spans, mask))
