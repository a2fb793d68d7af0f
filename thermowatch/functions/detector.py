"""Detection rules: check the mean against the tolerance band and the readings against the cooling curve."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermowatch.settings import PROFILE_SETTINGS, Settings

# Window statuses, as they appear in published alerts. Unstable means switched off.
STABLE = "Stable"
UNSTABLE = "Unstable"
OTHER = "Other"

# Verdicts for replay frames.
NORMAL = "normal"
TURNED_OFF = "turned_off"
INCONCLUSIVE = "inconclusive"
UNDECIDED = "undecided"


@dataclass(frozen=True, eq=False)
class Detector:
    """Detection rules as column expressions, using either constant or per-row settings.

    With the heater off, a chamber follows Newton's law of cooling: it drops a total of
    heater_power / heat_loss degrees from the setpoint, with a time constant of heat_capacity / heat_loss
    seconds. `fastest_rate` is an upper bound on the inverse time constant across all rows.
    """

    setpoint: Column
    tolerance: Column
    fit_below: Column
    misfit_above: Column
    heat_capacity: Column
    heat_loss: Column
    heater_power: Column
    fastest_rate: float = float("inf")

    @classmethod
    def fixed(cls, settings: Settings) -> "Detector":
        """Create a detector that applies the same settings to every row."""
        literals = {
            name: F.lit(float(getattr(settings, name))) for name in PROFILE_SETTINGS
        }
        return cls(**literals, fastest_rate=settings.cooling_rate)

    @classmethod
    def per_row(cls, fastest_rate: float = float("inf")) -> "Detector":
        """Create a detector that reads each setting from the column of the same name."""
        return cls(
            **{name: F.col(name) for name in PROFILE_SETTINGS},
            fastest_rate=fastest_rate
        )

    def too_low(self, temperature: Column) -> Column:
        return temperature <= self.setpoint - self.tolerance

    def too_high(self, temperature: Column) -> Column:
        return temperature >= self.setpoint + self.tolerance

    def in_band(self, temperature: Column) -> Column:
        """Return whether the temperature is strictly inside the tolerance band; false for null and NaN."""
        return F.coalesce(
            ~self.too_low(temperature) & ~self.too_high(temperature), F.lit(False)
        )

    @cached_property
    def full_drop(self) -> Column:
        """Total temperature drop from the setpoint to equilibrium with the heater off."""
        return self.heater_power / self.heat_loss

    @cached_property
    def _decay(self) -> Column:
        return -self.heat_loss / self.heat_capacity

    def heat_left(self, elapsed: Column | int) -> Column:
        """Return the fraction of the total drop remaining `elapsed` seconds after a switch-off."""
        return F.exp(self._decay * elapsed)

    def heat_lost(self, elapsed: Column | int) -> Column:
        """Return 1 - `heat_left`, using expm1 to avoid catastrophic cancellation at slow cooling rates."""
        return F.negate(F.expm1(self._decay * elapsed))

    def expected(self, elapsed: Column) -> Column:
        """Return the expected temperature `elapsed` seconds after a switch-off."""
        return self.setpoint - self.full_drop * self.heat_lost(elapsed)

    def time_to_lose(self, degrees: float) -> Column:
        """Return the seconds from switch-off until the chamber is `degrees` below setpoint; null if never reached."""
        return F.log1p(-degrees / self.full_drop) / self._decay

    def fits(self, sse: Column) -> Column:
        """Return whether the sum of squared errors is low enough to indicate a switch-off; false for NaN."""
        return sse < self.fit_below

    def window_status(self, mean: Column, sse: Column) -> Column:
        """Classify a window. The cooling curve fit applies only when the mean is outside the tolerance band."""
        return (
            F.when(self.in_band(mean), STABLE)
            .when(self.fits(sse), UNSTABLE)
            .otherwise(OTHER)
        )

    def frame_verdict(self, mean: Column, sse: Column, is_latched: Column) -> Column:
        """Classify a replay frame. Once a switch-off is latched, only the cooling curve fit applies."""
        return (
            F.when(~is_latched & self.in_band(mean), NORMAL)
            .when(self.fits(sse), TURNED_OFF)
            .when(sse > self.misfit_above, INCONCLUSIVE)
            .otherwise(UNDECIDED)
        )
