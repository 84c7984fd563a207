"""Column expressions that classify log rows and derive conversation attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col, concat, lit, when

from chatledger import vocabulary as words
from chatledger.functions.text import contains_after_start, fill_null
from chatledger.rules import Rules


def is_customer_turn() -> Column:
    """Match requests of any type, excluding the chat widget's automatic greeting."""
    return (
        contains_after_start(col("log_type"), "request")
        & ~col("event").eqNullSafe(words.GREETING_EVENT)
        & ~col("message").eqNullSafe(words.GREETING_MESSAGE)
    )


def counts_toward_depth(rules: Rules = Rules()) -> Column:
    """Match rows that count toward conversation depth."""
    if rules.skip_webhook_turns:
        return is_customer_turn() & (col("log_type") != words.WEBHOOK_REQUEST)
    return is_customer_turn()


def is_answer() -> Column:
    """Match rows where the bot detected an intent."""
    return col("intent") != ""


def is_fallback(rules: Rules = Rules()) -> Column:
    """Match answers with a fallback intent (the bot did not understand); never null."""
    intent = fill_null(col("intent"), "")
    if rules.fallback_anywhere:
        return intent.contains(words.FALLBACK_KEYWORD)
    return contains_after_start(intent, words.FALLBACK_KEYWORD)


def is_escalation() -> Column:
    """Match answers that escalate to a human agent; never null."""
    return col("intent").eqNullSafe(words.ESCALATION_INTENT)


def has_known_shopper() -> Column:
    """Match rows whose shopper ID is neither empty nor the unknown placeholder."""
    return ~col("ext_shopper_id").isin("", words.UNKNOWN_SHOPPER)


def channel() -> Column:
    """Aggregate to the messaging channel if any row originated there, otherwise to the site."""
    has_messaging_origin = bool_or(col("origin") == words.MESSAGING_ORIGIN)
    return when(has_messaging_origin, words.MESSAGING_ORIGIN).otherwise(
        words.SITE_ORIGIN
    )


def record_key(first_timestamp: Column) -> Column:
    """Build a conversation's key from its session ID and its first row's timestamp string."""
    return concat(col("session"), lit("_"), first_timestamp)
