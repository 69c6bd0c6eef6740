"""Writers with explicit save modes: append, overwrite, ignore and error."""

SAVE_MODES = ("append", "overwrite", "ignore", "error")


def check_mode(mode: str) -> str:
    m = mode.lower()
    if m == "errorifexists":
        m = "error"
    if m not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    return m
