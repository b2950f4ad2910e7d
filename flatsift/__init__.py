"""Turn scraped property listings into analysis-ready tables with Spark."""

from flatsift.plans.cleaning import clean
from flatsift.session import build_session
from flatsift.settings import PriceCeiling, Settings

__all__ = ["PriceCeiling", "Settings", "build_session", "clean"]
