"""Hand prepared batches to a provider function on the executors.

The function is called once per batch, in batch order within a chunk, inside
``groupBy('campaign_id', 'chunk').applyInPandas``: a group is one chunk of at
most ``chunk_size`` ids, so no group grows with the campaign. Spark may rerun
a task, so delivery is at least once; write the results once before anything
reads them.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwave.schemas import SEND_RESULTS


class Throttled(Exception):
    """Raised by a send function when the provider refuses the whole batch for rate."""


SendBatch = Callable[[pd.DataFrame], pd.DataFrame]

MESSAGE_COLUMNS = [
    "campaign_id",
    "chunk",
    "batch",
    "pos",
    "recipient_id",
    "attempt",
    "provider",
    "from_email",
    "to_email",
    "name",
    "subject",
    "html",
    "idempotency_key",
    "unsubscribe_url",
]


def _dispatcher(send_batch: SendBatch):
    cols = SEND_RESULTS.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["batch", "pos"], kind="stable")
        out = []
        throttled = False
        for _, msgs in pdf.groupby("batch", sort=True):
            base = msgs[["campaign_id", "chunk", "batch", "recipient_id", "attempt"]].copy()
            if throttled:
                res = base.assign(status="throttled", permanent=False, provider_message_id=None, error=None)
            else:
                try:
                    got = send_batch(msgs.reset_index(drop=True))
                    res = base.merge(got[["recipient_id", "status", "permanent", "provider_message_id", "error"]],
                                     on="recipient_id", how="left")
                    res["status"] = res["status"].fillna("failed")
                    res["permanent"] = res["permanent"].fillna(False).astype(bool)
                    res["error"] = res["error"].where(res["status"] != "failed", res["error"].fillna("no result"))
                except Throttled:
                    throttled = True
                    res = base.assign(status="throttled", permanent=False, provider_message_id=None, error=None)
                except Exception as exc:  # any other failure of the call is transient
                    res = base.assign(status="failed", permanent=False, provider_message_id=None, error=str(exc) or type(exc).__name__)
            out.append(res[cols])
        if not out:
            return pd.DataFrame(columns=cols)
        return pd.concat(out, ignore_index=True)

    return run


def dispatch_batches(prepared: DataFrame, send_batch: SendBatch) -> DataFrame:
    """Send every sendable prepared row through ``send_batch``; return send results.

    ``send_batch`` receives one batch as a pandas DataFrame of
    :data:`MESSAGE_COLUMNS` and returns rows of recipient_id, status ('sent'
    or 'failed'), permanent, provider_message_id and error; it raises
    :class:`Throttled` to stop the rest of the chunk, which is then reported
    throttled. Pacing is the function's concern.
    """
    msgs = prepared.filter(F.col("verdict") == "sendable").select(*MESSAGE_COLUMNS)
    return msgs.groupBy("campaign_id", "chunk").applyInPandas(_dispatcher(send_batch), SEND_RESULTS)
