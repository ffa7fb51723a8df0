"""Load monitoring for all feeds, based on staging, the control table and the execution log."""
