"""Exact decimal arithmetic for money. Overflow returns null instead of rounding or raising."""

from tradekeel.schemas import USD_VALUE


def _shift_decimal_point(number: str, places: int, data_type: str) -> str:
    return f"try_cast(try_cast({number} AS string) || 'E{places}' AS {data_type})"


def usd_value(quantity: str, price: str) -> str:
    """Multiply ``quantity`` by ``price``, both of scale 8, giving an exact result of scale 16.

    Spark rounds a product whose declared precision would exceed 38 digits. Typical amounts are
    cast to narrower types to stay within that limit; rare larger ones are multiplied as unscaled
    integers.
    """
    unscaled_quantity, unscaled_price = (
        _shift_decimal_point(x, 8, "decimal(38,0)") for x in (quantity, price)
    )
    return f"""CASE
        WHEN {price} IS NULL THEN NULL
        ELSE coalesce(
            try_cast({quantity} AS decimal(19,8)) * try_cast({price} AS decimal(18,8)),
            {_shift_decimal_point(f"try_multiply({unscaled_quantity}, {unscaled_price})", -16, USD_VALUE)})
    END"""


def signed_amount(amount: str, side: str = "side") -> str:
    """Return ``amount`` for a buy, ``-amount`` for a sell and zero for any other or null side."""
    return f"CASE {side} WHEN 'buy' THEN {amount} WHEN 'sell' THEN -{amount} ELSE 0 END"


def usd_sum(value: str, condition: str, if_none: str = "NULL") -> str:
    """Build an aggregate that sums ``value`` over the rows matching ``condition``.

    A null value in a matching row indicates overflow, so it propagates to the sum instead of
    being skipped.
    """
    return f"""CASE
        WHEN count_if({condition}) = 0 THEN {if_none}
        WHEN count_if(({condition}) AND {value} IS NULL) = 0 THEN try_sum(if({condition}, {value}, NULL))
    END"""


def net_usd_sum(quantity: str, price: str, value: str) -> str:
    """Build an aggregate for the exact sum of ``value``, which is ``usd_value(quantity, price)``.

    The result is null only if the sum itself overflows, regardless of the size of offsetting
    terms. Rare large terms are multiplied and summed in 12-digit chunks.
    """
    is_small = f"coalesce(abs(double({value})) < 1e12, false)"
    (quantity_high, quantity_low), (price_high, price_low) = (
        (
            f"cast({x} div 10000 AS decimal(13,0))",
            f"cast({x} % 10000 * {10**8} AS decimal(13,0))",
        )
        for x in (quantity, price)
    )
    partial_products = (
        f"{quantity_high} * {price_high}",
        f"{quantity_high} * {price_low} + {quantity_low} * {price_high}",
        f"{quantity_low} * {price_low}",
    )
    large_sum = "0"
    for product in partial_products:
        large_sum = f"try_add(try_multiply({large_sum}, {10**12}), try_sum(if({is_small}, NULL, {product})))"
    small_sum = f"try_sum(if({is_small}, {value}, 0))"
    unscaled_total = (
        f"try_add({large_sum}, {_shift_decimal_point(small_sum, 16, 'decimal(38,0)')})"
    )
    return f"if(bool_and({is_small}), {small_sum}, {_shift_decimal_point(unscaled_total, -16, USD_VALUE)})"


def format_percent(ratio: str) -> str:
    """Format a ratio as a percentage like ``12%``, rounding half to even. Null becomes a dash."""
    return (
        f"coalesce(cast(cast(bround({ratio} * 100) AS bigint) AS string) || '%', '—')"
    )
