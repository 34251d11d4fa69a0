"""Type inference for CSV columns, based on all values in each column."""

from __future__ import annotations

from tillhouse.functions.numbers import is_number, plain_number, whole_number

# Expression builders that parse a string as each type. Unparseable values become null.
TYPE_PARSERS = {"BIGINT": whole_number, "DOUBLE": plain_number, "STRING": str}


def inferred_type_expr(column: str) -> str:
    """Return an aggregate expression that infers a string column's type: `bigint`, `double` or `string`.

    An integer column is `bigint` only if it has no nulls. Otherwise it is `double`, as is an all-null column.
    """
    return f"""CASE WHEN count({whole_number(column)}) = count(*) THEN 'bigint'
                    WHEN count_if(NOT {is_number(f'trim({column})')}) = 0 THEN 'double'
                    ELSE 'string' END"""
