"""Typed commands from the raw client command log.

Each command row carries a JSON request body as the client sent it. The body
is parsed into Spark's VARIANT type (``try_parse_json``), which keeps the JSON
type of every value, so "a JSON boolean" and "a string holding a number" are
told apart exactly and everything stays JVM-side.

The client-side checks decide ``valid``; the first failing check is kept as
``reason``. Numbers may be JSON numbers or strings holding one (surrounding
white space allowed). Money is rounded half up to cents after the check that
it is > 0, so a later business rule on whole cents can still refuse it. A body
that repeats a field has its last value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import FREQUENCIES
from ledgerloom.functions.text import clean_text, cut_to_width, trim_text
from ledgerloom.schemas import MONEY

# Command kinds and the id field that names each one's target.
TARGET_FIELD = {
    "transfer": "recipientUserId",
    "request": "payerUserId",
    "respond": "requestId",
    "budget_delete": "budgetId",
    "recurring_create": "recipientUserId",
    "recurring_update": "recurringId",
    "recurring_cancel": "recurringId",
}
# Kinds and their money field.
MONEY_FIELD = {
    "transfer": "amount",
    "request": "amount",
    "recurring_create": "amount",
    "recurring_update": "amount",
    "budget_upsert": "monthlyLimit",
    "split_bill": "totalAmount",
    "register": "openingBalance",
}
MEMO_KINDS = ("transfer", "request", "recurring_create", "recurring_update")
TAG_KINDS = ("transfer", "budget_upsert", "recurring_create", "recurring_update")
ANONYMOUS_KINDS = ("register", "login")
KINDS = ("transfer", "request", "respond", "budget_upsert", "budget_delete", "mark_read", "register",
         "login", "recurring_create", "recurring_update", "recurring_cancel", "split_bill")
DEFAULT_OPENING_BALANCE = 1000
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
MAX_BIGINT = 9223372036854775807

# The largest storable amount. A transfer above it is cut to it: no balance covers either.
LARGEST_AMOUNT = Decimal("9999999999999999.99")
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Widths of the stored columns that commands fill.
MEMO_WIDTH, TAG_WIDTH = 160, 40
TEXT_FIELDS = ("memo", "tag", "fullName", "email", "password", "frequency", "nextRunDate", "description", "splitMethod")
LIST_FIELDS = ("notificationIds", "participantUserIds", "participantAmounts")


def _extract(df: DataFrame) -> DataFrame:
    """Pull the fields out of the body: JSON types (``_t_``), texts (``_s_``), decimals (``_d_``), lists (``_a_``).

    The body is taken apart once, and each kind has only one id field and one money field
    (``target`` and ``money``), so a command costs a few look-ups and not one for each field there is.
    """
    def field(name: str | Column) -> Column:
        return F.try_element_at("_fields", F.lit(name) if isinstance(name, str) else name)

    fields = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    found = {"target": field(_field_of_kind(TARGET_FIELD)), "money": field(_field_of_kind(MONEY_FIELD)),
             **{name: field(name) for name in (*TEXT_FIELDS, *LIST_FIELDS, "accept", "isActive")}}
    df = df.withColumn("_fields", fields).select("*", *[v.alias(f"_v_{name}") for name, v in found.items()])
    types = [F.schema_of_variant(f"_v_{name}").alias(f"_t_{name}")
             for name in ("target", "money", "memo", "tag", "accept", "isActive", "participantAmounts")]
    parts = [F.try_variant_get(f"_v_{name}", "$", kind).alias(f"_{letter}_{name}") for letter, kind, names in (
        ("s", "string", ("target", "money", *TEXT_FIELDS)), ("d", "decimal(38,10)", ("target", "money")),
        ("b", "boolean", ("accept", "isActive")), ("a", "array<variant>", LIST_FIELDS)) for name in names]
    return df.select("*", F.col("_fields").isNotNull().alias("_is_object"), *types, *parts).drop(
        "_fields", *[f"_v_{name}" for name in found])


def _is_number_type(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def _number_of(t: Column, d: Column, s: Column) -> Column:
    """A JSON number, or a string holding one; NULL otherwise."""
    return (F.when(_is_number_type(t), d)
            .when(t == "STRING", trim_text(s).try_cast("decimal(38,10)")))


def _number(name: str) -> Column:
    return _number_of(F.col(f"_t_{name}"), F.col(f"_d_{name}"), F.col(f"_s_{name}"))


def _element_number(x: Column) -> Column:
    return _number_of(F.schema_of_variant(x), F.try_variant_get(x, "$", "decimal(38,10)"),
                      F.try_variant_get(x, "$", "string"))


def _whole(n: Column) -> Column:
    """The bigint value of a whole number, NULL for fractions and out-of-range values."""
    return F.when(n.isNotNull() & (n == F.floor(n)) & (F.abs(n) <= MAX_BIGINT), n.cast("bigint"))


def _present(name: str) -> Column:
    t = F.col(f"_t_{name}")
    return t.isNotNull() & (t != "VOID")


def _text(name: str) -> Column:
    return F.col(f"_s_{name}")


def _id_list(name: str) -> Column:
    """Items of a JSON list that are whole numbers (or strings holding one)."""
    ids = F.transform(F.col(f"_a_{name}"), lambda x: _whole(_element_number(x)))
    return F.filter(ids, lambda x: x.isNotNull())


def _amount_list(name: str) -> Column:
    """Items of a JSON list that are numbers (or numeric strings), rounded to cents."""
    amounts = F.transform(F.col(f"_a_{name}"), lambda x: F.round(_element_number(x), 2).cast(MONEY))
    return F.filter(amounts, lambda x: x.isNotNull())


def _field_of_kind(fields: dict[str, str]) -> Column:
    """The name of the field that ``fields`` gives for the command's kind, NULL for other kinds."""
    return F.coalesce(*[F.when(F.col("kind") == kind, F.lit(field)) for kind, field in fields.items()])


def parse_commands(commands: DataFrame) -> DataFrame:
    """One typed row per command with ``valid`` and the first failing ``reason``.

    Columns: seq, ts, kind, user_id, valid, reason, target_id, amount,
    too_large (the amount cannot be stored), memo, tag, memo_set, tag_set, accept, full_name, email, password, frequency,
    next_run_date, is_active, description, split_method, participant_user_ids,
    participant_amounts, notification_ids.
    """
    kind = F.col("kind")
    commands.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = _extract(commands).withColumns({"_target": _whole(_number("target")), "_raw_money": _number("money")})
    target = F.col("_target")
    raw_money = F.col("_raw_money")
    opening = F.when(_present("money"), raw_money).otherwise(F.lit(DEFAULT_OPENING_BALANCE).cast("decimal(38,10)"))

    # Decimals hold 28 digits before the point and ten after it, so the sign and the size
    # of amounts beyond either are read off their text.
    money_text = trim_text("_s_money")
    is_number = _is_number_type(F.col("_t_money")) | (F.col("_t_money") == "STRING")
    df = df.withColumns({"_size": F.when(is_number & money_text.rlike(NUMBER_TEXT), money_text.try_cast("double")),
                         "_money": F.when(kind == "register", opening).otherwise(raw_money)})
    size, money_value = F.col("_size"), F.col("_money")
    too_large = F.coalesce((money_value > LARGEST_AMOUNT) | (size > float(LARGEST_AMOUNT)), F.lit(False))

    def kind_in(*kinds: str) -> Column:
        return kind.isin(*kinds)

    # The checks read the trimmed texts, which are made once.
    df = df.withColumns({
        "full_name": F.when(kind == "register", trim_text(_text("fullName"))),
        "email": F.when(kind_in("register", "login"), F.lower(trim_text(_text("email")))),
        "password": F.when(kind_in("register", "login"), trim_text(_text("password"))),
        "next_run_date": F.when(kind == "recurring_create", trim_text(_text("nextRunDate"))),
        "description": F.when(kind == "split_bill", trim_text(_text("description"))),
        "too_large": too_large})
    too_large = F.col("too_large")

    def blank(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")) == ""

    checks: list[tuple[Column, str]] = [
        (~F.col("_is_object"), "body is not a JSON object"),
        (~kind.isin(*KINDS), "unknown command kind"),
        (F.col("user_id").isNull() & ~kind_in(*ANONYMOUS_KINDS), "no signed-in user"),
        (kind_in(*TARGET_FIELD) & ~(target.isNotNull() & (target > 0)), "id is not a whole number > 0"),
        (kind_in("transfer", "request", "recurring_create", "budget_upsert", "split_bill")
         & ~F.coalesce(size > 0, F.lit(False)), "amount is not > 0"),
        ((kind == "register") & ~F.coalesce((opening >= 0) | too_large, F.lit(False)), "opening balance is < 0"),
        ((kind == "respond") & (F.coalesce(F.col("_t_accept"), F.lit("")) != "BOOLEAN"),
         "accept is not a JSON boolean"),
        ((kind == "mark_read") & ~F.coalesce(F.size(F.col("_a_notificationIds")) > 0, F.lit(False)),
         "notificationIds is missing or empty"),
        ((kind == "split_bill") & ~F.coalesce(F.size(F.col("_a_participantUserIds")) > 0, F.lit(False)),
         "participantUserIds is missing or empty"),
        (kind_in("register") & blank("full_name"), "fullName is blank"),
        (kind_in("register", "login") & blank("email"), "email is blank"),
        (kind_in("register", "login") & blank("password"), "password is blank"),
        ((kind == "split_bill") & blank("description"), "description is blank"),
        ((kind == "recurring_create") & blank("next_run_date"), "nextRunDate is blank"),
        ((kind == "recurring_create") & ~F.coalesce(_text("frequency").isin(*FREQUENCIES), F.lit(False)),
         "frequency is not daily, weekly, biweekly or monthly"),
        (kind_in(*MONEY_FIELD) & ~kind_in("transfer", "recurring_update") & too_large, "amount is too large to be stored"),
    ]
    reason = None
    for cond, text in checks:
        c = F.coalesce(cond, F.lit(True))
        reason = F.when(c, F.lit(text)) if reason is None else reason.when(c, F.lit(text))

    split_method = F.coalesce(_text("splitMethod"), F.lit("equal"))
    is_active = F.when(F.col("_t_isActive") == "BOOLEAN", F.col("_b_isActive"))
    out = (df
           .withColumn("reason", reason)
           .withColumn("valid", F.col("reason").isNull())
           .withColumn("target_id", F.when(kind_in(*TARGET_FIELD), target))
           .withColumn("amount", F.when((kind == "transfer") & too_large, F.lit(LARGEST_AMOUNT))
                       .when(kind_in(*MONEY_FIELD), F.round(money_value, 2).try_cast(MONEY)))
           .withColumn("memo", F.when(kind_in(*MEMO_KINDS), clean_text(_text("memo"))))
           .withColumn("tag", F.when(kind_in(*TAG_KINDS), clean_text(_text("tag"))))
           .withColumn("memo_set", F.when(kind_in(*MEMO_KINDS), _present("memo")))
           .withColumn("tag_set", F.when(kind_in(*TAG_KINDS), _present("tag")))
           .withColumn("accept", F.when(kind == "respond", F.col("_b_accept")))
           .withColumn("frequency", F.when(kind_in("recurring_create", "recurring_update"), _text("frequency")))
           .withColumn("is_active", F.when(kind == "recurring_update", is_active))
           .withColumn("split_method", F.when(kind == "split_bill", split_method))
           .withColumn("participant_user_ids", F.when(kind == "split_bill", _id_list("participantUserIds")))
           .withColumn("participant_amounts",
                       F.when((kind == "split_bill") & _present("participantAmounts"),
                              _amount_list("participantAmounts")))
           .withColumn("notification_ids", F.when(kind == "mark_read", _id_list("notificationIds"))))
    return out.select("seq", "ts", "kind", "user_id", "valid", "reason", "target_id", "amount", "too_large",
                      "memo", "tag", "memo_set", "tag_set", "accept", "full_name", "email", "password", "frequency",
                      "next_run_date", "is_active", "description", "split_method", "participant_user_ids",
                      "participant_amounts", "notification_ids")


PARSED_COLUMNS = ("seq", "kind", "user_id", "valid", "target_id", "amount", "memo", "tag")


def rejects(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Commands the client checks refuse, with the raw body and the reason."""
    return (parsed.filter(~F.col("valid")).select("seq", "reason")
            .join(raw.select("seq", "ts", "kind", "user_id", "body"), "seq")
            .select("seq", "ts", "kind", "user_id", "body", "reason"))


def of_kind(parsed: DataFrame, *kinds: str) -> DataFrame:
    """Commands of some kinds, with memo and tag cut to the widths they are stored in."""
    return parsed.filter(F.col("kind").isin(*kinds)).withColumns({
        "memo": cut_to_width("memo", MEMO_WIDTH), "tag": cut_to_width("tag", TAG_WIDTH)})
