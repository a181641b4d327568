"""Parse SQL statements with Spark's parser and extract table references and their offsets."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"


@dataclass(frozen=True)
class TableReference:
    """A table identifier and optional time travel clause, with the text span covering both."""

    name: list[str]
    start: int
    end: int
    has_alias: bool
    snapshot: str | None = None
    time: str | None = None


@dataclass(frozen=True)
class Statement:
    """A parsed SQL statement.

    ``kind`` is the logical plan's node name; ``target`` is the table of an INSERT, DELETE or DROP.
    """

    text: str
    kind: str
    target: TableReference | None
    sources: list[TableReference]
    overwrites: bool

    @classmethod
    def parse(cls, spark: SparkSession, text: str) -> "Statement":
        # The parser takes its dialect from the thread's active session.
        session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
        previous_session = session_class.active()
        session_class.setActiveSession(spark._jsparkSession)
        try:
            plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
        finally:
            session_class.setActiveSession(previous_session)

        main_plan = plan.child() if plan.nodeName() == "UnresolvedWith" else plan
        kind, sources, target = (
            main_plan.nodeName(),
            list(_find_table_references(plan)),
            None,
        )
        if kind in ("InsertIntoStatement", "DeleteFromTable", "DropTable"):
            target = next(
                _find_table_references(
                    main_plan.child() if kind == "DropTable" else main_plan.table()
                ),
                None,
            )
        overwrites = kind == "InsertIntoStatement" and main_plan.overwrite()
        return cls(text, kind, target, [s for s in sources if s != target], overwrites)


def split_statements(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons inside quotes or comments."""
    statements = re.findall(
        f"(?:{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        text.strip()
        for text in statements
        if re.sub(_COMMENT_PATTERN, "", text, flags=re.DOTALL).strip()
    ]


def split_at_where(text: str) -> tuple[str, str]:
    """Return the text before the first WHERE and the predicate after it (``true`` if absent)."""
    for match in re.finditer(
        rf"{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|(\bWHERE\b)",
        text,
        re.DOTALL | re.IGNORECASE,
    ):
        if match[1]:
            return text[: match.start()], text[match.end() :]
    return text, "true"


def _find_table_references(
    node: JavaObject, has_alias: bool = False
) -> Iterator[TableReference]:
    kind = node.nodeName()
    if kind in ("UnresolvedRelation", "UnresolvedIdentifier"):
        name_parts = (
            node.nameParts()
            if kind == "UnresolvedIdentifier"
            else node.multipartIdentifier()
        )
        yield TableReference(_seq_to_list(name_parts), *_span(node), has_alias)
    elif kind == "RelationTimeTravel":
        table = next(_find_table_references(node.relation()))
        snapshot = node.version()
        timestamp = node.timestamp()
        yield TableReference(
            table.name,
            table.start,
            _span(node)[1],
            has_alias,
            snapshot.get() if snapshot.isDefined() else None,
            timestamp.get().sql() if timestamp.isDefined() else None,
        )
    else:
        for child in _seq_to_list(node.children()) + _seq_to_list(node.innerChildren()):
            yield from _find_table_references(child, has_alias=kind == "SubqueryAlias")


def _span(node: JavaObject) -> tuple[int, int]:
    return node.origin().startIndex().get(), node.origin().stopIndex().get() + 1


def _seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
