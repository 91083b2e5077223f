"""Allow or block URLs using a few hand-written rules and a block list of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

from bidwright.llm.bloom import BITS_PER_VALUE, add_membership_flag
from bidwright.llm.frames import lower_ascii

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid|sessionid)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, index file
    and repeated or trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), "/{2,}", "/")
    path = regexp_replace(path, r"/(index\.(html?|php))?\z", "")
    query_params = F.filter(
        split(_part(url, 3), "&"), lambda x: (x != "") & ~x.rlike(_TRACKING)
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(_part(url, 1) != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages_df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: float = BITS_PER_VALUE,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to each row.

    The longest matching rule sets the verdict; ties go to the first rule. If no rule matches,
    ``rule`` is null and the page is blocked if it is ``listed``, meaning that ``url_col`` in
    ``block_list_df`` contains a URL with the same canonical form. A null URL or one without ``://``
    has an empty host and path and is allowed. Duplicate rows are preserved, and an empty block list
    blocks nothing.

    URLs are never truncated, empty input produces empty output, and existing columns with the same
    name as an output column are overwritten.
    """
    url = col(url_col)
    host = col("host")
    path = col("path")
    parsed_df = pages_df.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    blocked_df = block_list_df.select(canonical_url(url))
    flagged_df = add_membership_flag(
        parsed_df, "canonical_url", blocked_df, "listed", bits_per_url
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return flagged_df.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*verdicts, when(col("listed"), BLOCK).otherwise(ALLOW)),
        }
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL, group)
