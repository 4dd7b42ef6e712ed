"""Quarantine invalid messages so that valid ones can still be processed."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wickline.operators.messages import filter_valid_messages, filter_rejected_messages
from wickline.session import cached

# Table under a job's output path that holds rejected messages and their rejection reasons.
REJECTS = "rejects"

logger = logging.getLogger(__name__)


class BadMessageError(ValueError):
    """Raised in strict mode when a message cannot be decoded."""


@contextmanager
def sifted(
    parsed: DataFrame,
    report: Callable[[DataFrame], None],
    strict: bool = False,
    keep_payload: bool = False,
) -> Iterator[DataFrame]:
    """Pass rejected messages to ``report`` and yield the valid ones, parsing each only once.

    With ``strict``, an invalid message raises ``BadMessageError`` instead, before any write.
    """
    if not keep_payload:
        parsed = parsed.withColumn(
            "payload", when(col("reason").isNotNull(), col("payload"))
        )
    with cached(parsed) as messages_df:
        rejected_df = filter_rejected_messages(messages_df)
        if not strict:
            report(rejected_df.hint("rebalance"))
        elif reject := rejected_df.orderBy("seq").first():
            raise BadMessageError(
                f"Cannot decode message {reject.seq}: reason {reject.reason}, key {reject.bad_key}"
            )
        if logger.isEnabledFor(logging.INFO):
            counts = dict(messages_df.groupBy("reason").count().collect())
            logger.info(
                "Decoded %d messages, set aside: %s",
                counts.pop(None, 0),
                counts or "none",
            )
        yield filter_valid_messages(messages_df)
