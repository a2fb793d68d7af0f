"""Fleet-wide detector settings."""

import math
from dataclasses import dataclass

# The settings that a device's profile may override.
PROFILE_SETTINGS = (
    "setpoint",
    "tolerance",
    "fit_below",
    "misfit_above",
    "heat_capacity",
    "heat_loss",
    "heater_power",
)

# Beyond this many time constants, the square of the cooling curve underflows a 64-bit float.
MAX_TIME_CONSTANTS = 300


@dataclass(frozen=True)
class Settings:
    """Detection thresholds, cooling model constants for an unheated incubator, and windowing parameters.

    Attributes:
        setpoint: midpoint of the normal band and initial temperature of the cooling curve, in degrees Celsius.
        tolerance: half-width of the normal band.
        fit_below: sum of squared errors (SSE) below which the readings fit the cooling curve.
        misfit_above: in a replay, the SSE above which the readings clearly do not fit the curve.
        heat_capacity: heat capacity of the chamber, in joules per degree.
        heat_loss: heat loss through the walls, in watts per degree.
        heater_power: power needed to hold the chamber at the setpoint, in watts.
        window_seconds: duration of a sliding window.
        slide_seconds: interval between the starts of consecutive windows.
        min_readings: minimum number of readings needed to classify a window.
        frame_rows: number of consecutive readings in one replay frame.
    """

    setpoint: float = 38.2
    tolerance: float = 0.5
    fit_below: float = 1.3
    misfit_above: float = 2.0
    heat_capacity: float = 1125.6
    heat_loss: float = 0.239
    heater_power: float = 3.96
    window_seconds: int = 300
    slide_seconds: int = 60
    min_readings: int = 4
    frame_rows: int = 5

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not math.isfinite(value):
                raise ValueError(f"{name} must be finite, not {value}")
            if name != "setpoint" and value <= 0:
                raise ValueError(f"{name} must be above zero, not {value}")
        if self.window_seconds * self.cooling_rate > MAX_TIME_CONSTANTS:
            raise ValueError(
                f"a window may span at most {MAX_TIME_CONSTANTS} times heat_capacity / heat_loss seconds"
            )

    @property
    def cooling_rate(self) -> float:
        """The fraction of its excess heat that the chamber loses per second."""
        return self.heat_loss / self.heat_capacity


DEFAULTS = Settings()
