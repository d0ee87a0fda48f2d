"""Table names, keys and column groups of the track tables."""

from __future__ import annotations

# Heading tracks (intersections): one row per (recordingId, trackId, frame).
TRACK_KEYS = ("recordingId", "trackId")
ORDER = "frame"

# Highway tracks: one row per (source_file, id, frame).
HIGHWAY_KEYS = ("source_file", "id")

# The eleven double measurement columns of a heading track.
TRACK_MEASUREMENTS = (
    "xCenter", "yCenter", "heading",
    "xVelocity", "yVelocity", "xAcceleration", "yAcceleration",
    "lonVelocity", "latVelocity", "lonAcceleration", "latAcceleration",
)

TRACK_COLUMNS = ("recordingId", "trackId", "frame", "trackLifetime") + TRACK_MEASUREMENTS + ("source_file",)

# Integer columns kept as int when a track table is downcast for storage.
TRACK_INT_COLUMNS = ("recordingId", "trackId", "frame", "trackLifetime")

# Highway columns dropped before the lane-change model: sight distances,
# headways, vehicle size, preceding speed, the eight neighbour ids and the lane.
HIGHWAY_NEIGHBOUR_IDS = (
    "precedingId", "followingId", "leftPrecedingId", "leftAlongsideId",
    "leftFollowingId", "rightPrecedingId", "rightAlongsideId", "rightFollowingId",
)
HIGHWAY_CONTEXT_COLUMNS = (
    "width", "height", "frontSightDistance", "backSightDistance",
    "dhw", "thw", "ttc", "precedingXVelocity",
) + HIGHWAY_NEIGHBOUR_IDS + ("laneId",)
HIGHWAY_ID_COLUMNS = ("id",) + HIGHWAY_NEIGHBOUR_IDS + ("laneId",)
HIGHWAY_MOTION = ("x", "y", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration")

# Features of the stop-before-pedestrian model, in tensor order.
STOP_FEATURES = (
    "xCenter", "yCenter", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration",
    "lonVelocity", "latVelocity", "lonAcceleration", "latAcceleration",
)

# Engineered turn features, in the order the models and the live feed use.
TURN_FEATURES = (
    "heading_change", "total_velocity", "total_acceleration", "heading_change_rate",
    "turning_radius", "angular_velocity", "curvature",
    "heading_change_mean", "heading_change_std", "heading_change_max",
    "total_velocity_mean", "total_velocity_std", "total_velocity_max",
    "angular_velocity_mean", "angular_velocity_std", "angular_velocity_max",
)

TURN_LABELS = ("left_turn", "right_turn", "straight")

# The fifteen derived turn features (TURN_FEATURES without heading_change).
DERIVED_TURN_FEATURES = TURN_FEATURES[1:]

# Named feature sets of the turn and stop models:
#   engineered - heading, heading change, lon/lat velocity and acceleration, and the fifteen derived features,
#   raw        - the ten position, velocity and acceleration columns of the stop model,
#   minimal    - x and y velocity and the heading change of the window models.
FEATURE_PRESETS = {
    "engineered": ("heading", "heading_change", "lonVelocity", "latVelocity", "lonAcceleration", "latAcceleration")
    + DERIVED_TURN_FEATURES,
    "raw": STOP_FEATURES,
    "minimal": ("xVelocity", "yVelocity", "heading_change"),
}
