"""Record every load in the run log, whether it succeeds or fails."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from ordermill.functions.times import utc_now
from ordermill.schemas import FAILED, RUN_LOG, SUCCESS
from ordermill.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The layer name and row counts of a successful load."""

    layer_name: str
    rows_processed: int
    rows_rejected: int

    @property
    def message(self) -> str:
        """For example ``ORDERS STAGING LOAD SUCCESS`` or ``CORE LOAD SUCCESS``."""
        return f"{self.layer_name.replace('_', ' ')} LOAD {SUCCESS}"


def run_logged(
    warehouse: Warehouse, layer_name: str, load_fn: Callable[[], tuple[int, int]]
) -> LoadResult:
    """Run ``load_fn``, which returns its processed and rejected row counts, and log the outcome.

    On failure, the error message is logged and the exception is re-raised.
    """
    log_run = partial(
        warehouse.table(RUN_LOG).append_row, layer_name=layer_name, start_time=utc_now()
    )
    try:
        rows_processed, rows_rejected = load_fn()
    except Exception as error:
        log_run(status=FAILED, error_message=error)
        raise
    log_run(status=SUCCESS, rows_processed=rows_processed, rows_rejected=rows_rejected)
    result = LoadResult(layer_name, rows_processed, rows_rejected)
    _logger.info(
        "%s: %d rows processed, %d rejected",
        result.message,
        rows_processed,
        rows_rejected,
    )
    return result
