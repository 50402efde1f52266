"""Readers and writers for shipment exports, warehouse ledgers and run outputs."""
