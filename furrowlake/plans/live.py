"""Optional live tables maintained alongside the four gold views."""

from furrowlake.live.abandoned_carts import abandoned_carts_flow
from furrowlake.live.event_dedup import distinct_events_flow
from furrowlake.live.frost_alerts import frost_alerts_flow
from furrowlake.live.hourly_activity import hourly_activity_flow
from furrowlake.live.purchase_matches import purchase_matches_flow
from furrowlake.live.status_totals import status_totals_flow
from furrowlake.live.visits import visits_flow
from furrowlake.silver.orders import current_orders_flow
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import run_flows

LIVE_FLOWS = (
    current_orders_flow,
    distinct_events_flow,
    hourly_activity_flow,
    visits_flow,
    purchase_matches_flow,
    abandoned_carts_flow,
    frost_alerts_flow,
    status_totals_flow,
)


def update_live_tables(lake: Lakehouse) -> None:
    """Run all live flows until caught up. Call after the farm job, as they read its bronze tables and order history."""
    run_flows(flow(lake) for flow in LIVE_FLOWS)
