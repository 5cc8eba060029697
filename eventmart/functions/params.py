"""Column expressions for an event's ordered parameter array and the catalog's comma-separated lists.

They access the array one nested field at a time (all keys, all integers) and never pass whole structs to a
lambda. This lets Spark prune the string values, by far the widest part of the log, from the scan.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.conventions import EVENT_ID_KEY, SESSION_ID_KEY

PARAMS = "event_params"


def param_keys(params: str = PARAMS) -> Column:
    return F.col(f"{params}.key")


def param_ints(params: str = PARAMS) -> Column:
    return F.col(f"{params}.value.int_value")


def key_int_pairs(params: str = PARAMS) -> Column:
    """Return the parameters as an array of ``(key, int_value)`` structs."""
    return F.arrays_zip(
        param_keys(params).alias("key"), param_ints(params).alias("int_value")
    )


def params_count(params: str = PARAMS) -> Column:
    """Return the number of parameters, including null elements, or null if the array is null."""
    return F.array_size(param_keys(params)).cast("long")


def first_param_event_id(params: str = PARAMS, key: str = EVENT_ID_KEY) -> Column:
    """Return the event type id used by the marts: the first parameter's integer value, if its key is ``key``."""
    first = F.get(params, 0)
    return F.when(first["key"] == key, first["value"]["int_value"])


def last_param_session_id(params: str = PARAMS) -> Column:
    """Extract the session id by position: the last parameter's integer value, regardless of its key."""
    return F.try_element_at(params, F.lit(-1))["value"]["int_value"]


def param_value_text(value: Column) -> Column:
    """Return a parameter's string value, even if empty, falling back to its integer value cast to string."""
    return F.coalesce(value["string_value"], value["int_value"].cast("string"))


def keyed_session_id(params: str = PARAMS, key: str = SESSION_ID_KEY) -> Column:
    """Extract the session id by key: the last non-null integer value for ``key``.

    This is :func:`last_int_param` optimized for the one key that is read from every event. It checks the last
    element first and avoids lambdas, which would disable whole-stage codegen for the scan.
    """
    last = F.try_element_at(params, F.lit(-1))
    reversed_pairs = F.reverse(
        F.array_remove(
            key_int_pairs(params), _key_int_struct(key, F.lit(None).cast("long"))
        )
    )
    last_match = F.get(
        reversed_pairs, F.array_position(reversed_pairs["key"], key).cast("int") - 1
    )
    return F.coalesce(
        F.when(last["key"] == key, last["value"]["int_value"]), last_match["int_value"]
    )


def session_candidates(params: str = PARAMS, key: str = SESSION_ID_KEY) -> Column:
    """Return ``(key, int_value)`` pairs: only the session parameter if the array is well-formed, otherwise all."""
    first_pos = F.array_position(param_keys(params), key)
    only_at_end = (first_pos > 0) & (first_pos == params_count(params))
    return F.when(
        only_at_end, F.array(_key_int_struct(key, last_param_session_id(params)))
    ).otherwise(key_int_pairs(params))


def _key_int_struct(key: str, int_value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), int_value.alias("int_value"))


def int_param_position(
    key: str, params: str = PARAMS, *, from_end: bool = False
) -> Column:
    """Return the 1-based position of the first ``key`` parameter with a non-null integer, or 0 if there is none."""
    head = F.try_element_at(params, F.lit(-1 if from_end else 1))
    at_head = (head["key"] == key) & head["value"]["int_value"].isNotNull()
    matches = F.zip_with(
        param_keys(params),
        param_ints(params),
        lambda name, value: (name == key) & value.isNotNull(),
    )
    return F.when(at_head, 1).otherwise(
        F.array_position(F.reverse(matches) if from_end else matches, True).cast("int")
    )


def last_int_param(key: str, params: str = PARAMS) -> Column:
    """Return the last non-null integer value for ``key``."""
    return _last_param_value(key, params, lambda value: value["int_value"])


def last_string_param(key: str, params: str = PARAMS) -> Column:
    """Return the last non-null string value for ``key``."""
    return _last_param_value(key, params, lambda value: value["string_value"])


def last_text_param(key: str, params: str = PARAMS) -> Column:
    """Return the last non-null string or integer value for ``key``, as a string."""
    return _last_param_value(key, params, param_value_text)


def _last_param_value(
    key: str, params: str, extract: Callable[[Column], Column]
) -> Column:
    # Lambdas are interpreted, so only search the full array when the key's last occurrence has a null value.
    def value_at(index: Column) -> Column:
        return extract(F.try_element_at(params, index)["value"])

    from_end = F.array_position(F.reverse(param_keys(params)), key).cast("int")
    matches = F.transform(
        param_keys(params), lambda name, index: F.when(name == key, value_at(index + 1))
    )
    return F.when(
        from_end > 0,
        F.coalesce(
            value_at(-from_end), F.try_element_at(F.array_compact(matches), F.lit(-1))
        ),
    )


def split_list(text: Column | str) -> Column:
    """Split a comma-separated string without trimming whitespace or dropping empty entries."""
    return F.split(text, ",")


def expected_param_count(catalog_params: Column | str = "params") -> Column:
    """Return a catalog row's expected parameter count: its entries plus the session id, which is never listed."""
    return (F.array_size(split_list(catalog_params)) + 1).cast("long")
