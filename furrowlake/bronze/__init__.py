"""The bronze layer: raw tables ingested from source exports and topics."""
